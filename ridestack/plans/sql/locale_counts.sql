SELECT locale, count(*) AS n FROM riders GROUP BY locale

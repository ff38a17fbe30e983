SELECT trip_id,
       list_sort(list(updated_at)) AS updated_list,
       min(created_at) AS first_created_at,
       max(updated_at) AS last_updated_at,
       max(nullif(trim(reason, ' '), '')) AS final_reason
FROM staging_trips
GROUP BY trip_id

"""The restated country report on made-up rows."""

from decimal import Decimal

from ridestack.plans.reports import country_report
from tests.builders import PH


def test_money_counts_once_and_placeholders_are_no_drivers(spark):
    rows = [
        ("MX", "t1", "u1", "d1", "drop_off", 100.0, "10.005"), ("MX", "t1", "u1", "d2", None, None, None),
        ("MX", "t2", "u1", PH, "drop_off", 100.0, "0.01"), ("MX", "t3", None, None, "stop", 5.0, "2.00"),
        ("MX", "t4", "u2", "d1", "drop_off", None, None), (None, "t5", "u3", "d1", None, 7.0, "7.00"),
    ]
    rows = [(*r[:6], r[6] and Decimal(r[6])) for r in rows]
    fact = spark.createDataFrame(rows, "user_country string, trip_id string, user_id string, driver_id string, reason string, price double, price_eur decimal(18,3)")
    got = {r["user_country"]: tuple(r)[1:] for r in country_report(fact).collect()}
    assert got == {"MX": (3, 12.02, 1, 10.02, 0.75), None: (0, None, 0, None, 1.0)}

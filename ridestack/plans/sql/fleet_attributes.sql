-- Driver state and car type at the start of each fleet trip event.
SELECT l.line_no, l.id, l.driver, l.car, d.state AS driver_state, c.icon AS car_type
FROM fleet_log l
LEFT JOIN (
    SELECT id, state, updated_at, lead(updated_at) OVER w IS NULL AS newest,
           CASE WHEN row_number() OVER w = 1 THEN created_at ELSE lag(updated_at) OVER w END AS since
    FROM (SELECT * FROM fleet_drivers WHERE updated_at IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY id, updated_at ORDER BY line_no) = 1)
    WINDOW w AS (PARTITION BY id ORDER BY updated_at)
) d ON d.id = l.driver AND l.start_at >= d.since AND (d.newest OR l.start_at < d.updated_at)
LEFT JOIN (
    SELECT _id, icon, updated_at, lead(updated_at) OVER w IS NULL AS newest,
           CASE WHEN row_number() OVER w = 1 THEN created_at ELSE lag(updated_at) OVER w END AS since
    FROM (SELECT * FROM fleet_cars WHERE updated_at IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY _id, updated_at ORDER BY line_no) = 1)
    WINDOW w AS (PARTITION BY _id ORDER BY updated_at)
) c ON c._id = l.car AND l.start_at >= c.since AND (c.newest OR l.start_at < c.updated_at)

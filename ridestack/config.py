"""Business constants of the ride-hailing model."""

from __future__ import annotations

# Base64 MD5 of the empty string: the export's id for "no driver" and "no car".
PLACEHOLDER_ID = "1B2M2Y8AsgTpgAmY7PhCfg=="

# Fixed hours from UTC per rider country (no daylight saving); any other value, NULL included, is 0.
COUNTRY_UTC_OFFSET_HOURS = {"AR": -3, "CO": -5, "MX": -6, "CL": -4, "PE": -5, "EC": -5, "ES": 1}
DEFAULT_UTC_OFFSET_HOURS = 0

# Euros per unit of local currency per rider country; any other value, NULL included, converts at 1.0.
COUNTRY_EUR_RATE = {
    "AR": "0.001",
    "CO": "0.00023",
    "MX": "0.051",
    "CL": "0.001",
    "PE": "0.25",
    "EC": "0.93",
    "ES": "1.0",
}
DEFAULT_EUR_RATE = "1.0"

# Named time zones of the rider countries, with daylight saving.
COUNTRY_TIME_ZONE = {
    "AR": "America/Argentina/Buenos_Aires",
    "BR": "America/Sao_Paulo",
    "CL": "America/Santiago",
    "CO": "America/Bogota",
    "EC": "America/Guayaquil",
    "ES": "Europe/Madrid",
    "MX": "America/Mexico_City",
    "PE": "America/Lima",
}

# Rates of the restated fact: the above, with the market rate of the Argentine peso and one for Brazil.
RESTATED_EUR_RATE = {**COUNTRY_EUR_RATE, "AR": "0.0087", "BR": "0.16"}

# Closing reasons the export writes; open events carry ''.
CLOSING_REASONS = ("drop_off", "rider_cancel", "not_shown", "not_found", "system_cancel", "stop")

# The four failure reasons sampled when inspecting the trip log.
FAILURE_REASONS = ("not_found", "rider_cancel", "not_shown", "system_cancel")

# Effective-duration buckets: (label, exclusive upper bound in minutes); the last takes the rest and NULL.
DURATION_BUCKETS = (("<5 min", 5), ("5-10 min", 10), ("10-20 min", 20), ("20-40 min", 40))
DURATION_BUCKET_REST = "40+ min"

# Routes kept per rider country in the top-routes report.
TOP_ROUTES_PER_COUNTRY = 19

# Driver rows shown in the top-drivers chart.
TOP_DRIVERS = 5

# Waiting time, in minutes, that separates ordinary pick-ups from reservations.
RESERVATION_WAIT_MINUTES = 60

# The one known damage in exported lines and its repair: a surplus brace after the stops list.
DAMAGED_STOPS_END = "]}}]}"
REPAIRED_STOPS_END = "]}]}"

# Characters of a rejected line kept in the quarantine.
REJECT_TEXT_CHARS = 500

# Entities of the change logs, with the suffix of their landed files and archive member names.
ENTITY_FILE_SUFFIX = {
    "trips": "_trip.json",
    "users": "_users.json",
    "drivers": "_drivers.json",
    "cars": "_cars.json",
}
ENTITY_MEMBER_NAME = {
    "trips": "trip.json",
    "users": "users.json",
    "drivers": "drivers.json",
    "cars": "cars.json",
}
ENTITIES = ("trips", "users", "drivers", "cars")

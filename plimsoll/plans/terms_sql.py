"""DuckDB SQL fragments shared by the `*_sql` modules.

The reference queries favour readability over scalability and do not reuse any of the operators' expressions.
"""

from plimsoll.schema import DRAUGHT_COLUMNS, WEATHER_PARAMETERS

VALID_POSITION = "(lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180)"
KNOWN_SPEED = "(speed >= 0 AND speed < 102.3)"
HALF_HOUR_MICROS = 1_800_000_000
SIX_HOURS_MICROS = 21_600_000_000
PARAMETER_LIST = str(list(WEATHER_PARAMETERS.values()))
DRAUGHT_COLUMN_LIST = ", ".join(f'"{name}"' for name in DRAUGHT_COLUMNS)

EVENT_MICROS = r"""
CASE WHEN regexp_full_match("timestamp", '\d{4}-\d\d-\d\d[T ]\d\d:[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)?')
      AND "timestamp"[1:4] BETWEEN '1970' AND '2099' AND "timestamp"[12:13] < '24'
      AND regexp_extract("timestamp", '[+-](\d\d:\d\d)$', 1) <= '18:00'
     THEN epoch_us(TRY_CAST(regexp_replace("timestamp", '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP))
          - CASE "timestamp"[-6] WHEN '+' THEN 1 WHEN '-' THEN -1 ELSE 0 END * 60000000::BIGINT
          * coalesce(60 * TRY_CAST("timestamp"[-5:-4] AS INT) + TRY_CAST("timestamp"[-2:] AS INT), 0)
END"""


def has_keys_sql(*names: str) -> str:
    """Build a predicate that checks a message has all the given keys, even if their values are nil."""
    predicates = (
        f"""("{name}" IS NOT NULL OR list_contains(nil_keys, '{name}'))"""
        for name in names
    )
    return "(" + " AND ".join(predicates) + ")"


def is_known_sql(column: str) -> str:
    """Build a predicate that checks a column is finite and positive."""
    return f"(isfinite({column}::DOUBLE) AND {column} > 0)"


def to_utc(timestamp_expr: str) -> str:
    """Build an expression that converts a stored timestamp to a timezone-naive UTC timestamp."""
    return f"make_timestamp(epoch_us({timestamp_expr}))"


def lower_median(column: str) -> str:
    """Build an aggregate expression for the lower median of a column, ignoring nulls."""
    return f"(list({column} ORDER BY {column}) FILTER ({column} IS NOT NULL))[(count({column}) + 1) // 2]"


def km(a: str, b: str) -> str:
    """Build an expression for the haversine distance in km between points with `lat`/`lon` prefixes `a` and `b`."""
    return f"""(2 * 6371 * asin(sqrt(least(1, pow(sin(radians({b}lat - {a}lat) / 2), 2)
        + cos(radians({a}lat)) * cos(radians({b}lat)) * pow(sin(radians({b}lon - {a}lon) / 2), 2)))))"""


def _cast_draught_column(name: str, data_type: str) -> str:
    if name == "date":
        return """string_split("timestamp", 'T')[1] AS date"""
    if name == "beam":
        return (
            "replace(replace(beam::VARCHAR, 'nan', 'NaN'), 'inf', 'Infinity') AS beam"
        )
    return f'"{name}"::{data_type} AS "{name}"'


DRAUGHT_COLUMN_CASTS = ", ".join(
    _cast_draught_column(name, data_type) for name, data_type in DRAUGHT_COLUMNS.items()
)

MESSAGES_CTE = f"messages AS (SELECT *, {EVENT_MICROS} AS micros FROM ais_messages)"

SERIES_CTE = f"""{MESSAGES_CTE},
fixes AS (SELECT * FROM messages WHERE mmsi IS NOT NULL AND micros IS NOT NULL AND {VALID_POSITION}),
readings AS (SELECT * FROM messages WHERE mmsi IS NOT NULL AND micros IS NOT NULL AND {is_known_sql("draught")}),
track AS (SELECT * FROM fixes QUALIFY msg_id = max(msg_id) OVER (PARTITION BY mmsi, micros)),
soundings AS (SELECT * FROM readings QUALIFY msg_id = max(msg_id) OVER (PARTITION BY mmsi, micros))"""

NODES_CTE = f"""
node_rows AS (
    SELECT parameter_name, epoch_us(valid_time) AS t, lat + 0.0 AS lat, lon + 0.0 AS lon, issued_at,
           CASE WHEN isfinite(value) THEN value END AS value
    FROM weather_nodes
    WHERE epoch_us(valid_time) % {SIX_HOURS_MICROS} = 0 AND lat * 4 = floor(lat * 4) AND lon * 4 = floor(lon * 4)
      AND isfinite(lat + lon) AND list_contains({PARAMETER_LIST}, parameter_name)),
nodes AS (
    SELECT parameter_name, t, lat, lon,
           last(value ORDER BY issued_at) AS value, first(value ORDER BY issued_at) AS first_value
    FROM node_rows GROUP BY ALL)"""

# Interpolate per message and parameter as a weighted sum of nodes less than one grid step away. Requires the `messages` CTE.
WEATHER_CTE = f"""{NODES_CTE},
corners AS (
    SELECT msg_id, micros, lat, lon,
           (floor(micros / {SIX_HOURS_MICROS})::BIGINT + corner // 4) * {SIX_HOURS_MICROS} AS node_t,
           (floor(lat * 4) + corner // 2 % 2) / 4 AS node_lat,
           (floor(lon * 4) + corner % 2) / 4 AS node_lon
    FROM (SELECT msg_id, micros, lat, lon, unnest(range(8)) AS corner
          FROM messages WHERE micros IS NOT NULL AND {VALID_POSITION})),
weights AS (
    SELECT msg_id, node_t, node_lat, node_lon, unnest({PARAMETER_LIST}) AS parameter_name,
           (1 - abs(micros - node_t) / {SIX_HOURS_MICROS}) * (1 - 4 * abs(lat - node_lat)) * (1 - 4 * abs(lon - node_lon))
               AS weight
    FROM corners),
interpolated AS (
    SELECT msg_id, w.parameter_name, count(n.t) AS n_listed,
           bool_or(value IS DISTINCT FROM first_value) AS revised,
           CASE WHEN count(value) = count(*) THEN sum(value * weight) END AS new_value,
           CASE WHEN count(first_value) = count(*) THEN sum(first_value * weight) END AS old_value
    FROM weights w LEFT JOIN nodes n
      ON n.parameter_name = w.parameter_name AND n.t = node_t AND n.lat = node_lat AND n.lon = node_lon
    WHERE weight > 0 GROUP BY ALL),
weather AS (
    SELECT msg_id, {", ".join(f"max(new_value) FILTER (parameter_name = '{name}') AS {column}"
                              for column, name in WEATHER_PARAMETERS.items())}
    FROM interpolated GROUP BY ALL)"""

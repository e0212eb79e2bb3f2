"""Names and types of the message fields, the draught table and the weather parameters."""

from plimsoll.functions.columns import quoted

# The fields of a decoded message.
MESSAGE_FIELDS = {
    "mmsi": "string",
    "timestamp": "string",
    "type": "int",
    "lat": "double",
    "lon": "double",
    "speed": "double",
    "course": "double",
    "draught": "double",
    "ship_type": "int",
    "length": "double",
    "beam": "double",
    "shipname": "string",
    "destination": "string",
    "eu_id": "string",
    "loaded": "int",
    "haz_cargo": "int",
    "dac": "int",
    "fid": "int",
    "course_qual": "boolean",
    "speed_qual": "boolean",
    "heading_qual": "boolean",
    "spare": "int",
    "spare2": "int",
    "repeat": "int",
    "scaled": "boolean",
    "class": "string",
    "device": "string",
    "tagblock_timestamp": "string",
    "nmea": "string",
    "text": "string",
}

# The columns of the draught table, in stored order.
DRAUGHT_COLUMNS = {
    "draught": "float",
    "timestamp": "string",
    "date": "string",
    "type": "int",
    "mmsi": "string",
    "ship_type": "int",
    "length": "float",
    "spare": "string",
    "spare2": "string",
    "class": "string",
    "scaled": "string",
    "course_qual": "string",
    "speed_qual": "string",
    "device": "string",
    "heading_qual": "string",
    "haz_cargo": "string",
    "nmea": "string",
    "eu_id": "string",
    "dac": "string",
    "loaded": "string",
    "tagblock_timestamp": "string",
    "beam": "string",
    "fid": "string",
    "repeat": "string",
}

# `date` is derived from the timestamp; every other draught column is read from the message.
DRAUGHT_FIELDS = {
    name: data_type for name, data_type in DRAUGHT_COLUMNS.items() if name != "date"
}

# Maps each output column to its parameter name in forecasts and enriched raw messages.
WEATHER_PARAMETERS = {
    "pressure": "P Pressure",
    "temperature": "Temperature",
    "wind_u": "U component of wind",
    "wind_v": "V component of wind",
    "wave_height": "Wave Height",
    "wind_speed": "Wind Speed",
    "wind_direction": "Wind Direction",
}


def to_ddl(columns: dict[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to types."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in columns.items()
    )


def pick(mapping: dict[str, str], *names: str) -> dict[str, str]:
    """Return the entries of `mapping` with the given names, in the order given."""
    return {name: mapping[name] for name in names}

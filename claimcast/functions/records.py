"""Row serialization for quarantine tables."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr, to_json

from claimcast.functions import sql

_JSON_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def to_json_record(columns: Sequence[str]) -> Column:
    """Serialize the columns to a JSON string that ``from_json`` can parse back into the row."""
    return to_json(
        expr(f"struct({', '.join(map(sql.name, columns))})"), _JSON_TIMESTAMP_OPTIONS
    )

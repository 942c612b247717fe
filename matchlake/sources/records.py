"""Read and write match records as JSON Lines, using the source page structure rather than the table schema.

Null fields are omitted. Each scoreboard line has one key per cell, named as on the source site,
whether or not the table schema has a field for that cell.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType

from matchlake.operators.rows import evaluate_once
from matchlake.schemas import NAMED_CELLS, SCHEMAS, TEXT, struct_of

_FIELD_TO_KEY = {"sid": "sid", "tid": "tid", "pid": "pid", **NAMED_CELLS}
_COLUMN_TYPES = {field.name: field.dataType for field in SCHEMAS["match_details"]}
_RECORD_SCHEMA = struct_of(
    **{**_COLUMN_TYPES, "stats": ArrayType(MapType(TEXT, TEXT))}, unparsed=TEXT
)


def _name_value_pair(name: Column, value: Column) -> Column:
    return F.struct(name.alias("name"), value.alias("value"))


def _line_to_map(line: Column) -> Column:
    """Convert a scoreboard line struct to a map.

    Cells in ``other`` cannot override a named field. For duplicate names, the last non-null value is kept.
    """
    fields = F.array(
        *(
            _name_value_pair(F.lit(key), line[field])
            for field, key in _FIELD_TO_KEY.items()
        )
    )
    reserved_names = [*_FIELD_TO_KEY, *_FIELD_TO_KEY.values()]
    other_cells = F.filter(
        line["other"],
        lambda cell: ~cell["name"].isin(reserved_names) & F.isnotnull(cell["value"]),
    )
    reversed_cells = F.reverse(F.coalesce(other_cells, F.array()))
    deduplicated_cells = F.filter(
        reversed_cells,
        lambda cell, index: F.array_position(reversed_cells["name"], cell["name"])
        == index + 1,
    )
    non_null_fields = F.filter(fields, lambda cell: F.isnotnull(cell["value"]))
    return F.when(
        F.isnotnull(line),
        F.map_from_entries(F.concat(non_null_fields, F.reverse(deduplicated_cells))),
    )


def _map_to_line(keys: Column) -> Column:
    """Convert a map to a scoreboard line, inverting ``_line_to_map``. Unknown keys go to ``other``, sorted by name."""
    unknown_cells = F.map_filter(
        keys, lambda key, _: ~key.isin(*_FIELD_TO_KEY.values())
    )
    other_cells = F.sort_array(
        F.transform(
            F.map_entries(unknown_cells),
            lambda entry: _name_value_pair(entry["key"], entry["value"]),
        )
    )
    fields = [keys[key].alias(field) for field, key in _FIELD_TO_KEY.items()]
    return F.when(F.isnotnull(keys), F.struct(*fields, other_cells.alias("other")))


def write_records(matches_df: DataFrame, path: str) -> None:
    """Write match rows to a new directory as JSON Lines."""
    matches_df.withColumn("stats", F.transform("stats", _line_to_map)).write.json(
        path, ignoreNullFields=True
    )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per non-blank line: the raw ``record``, its parsed columns and a rejection ``reason`` if invalid."""
    raw_df = (
        spark.read.text(path)
        .select(F.col("value").alias("record"))
        .filter(F.trim("record") != "")
    )
    parsed = F.from_json(
        "record", _RECORD_SCHEMA, {"columnNameOfCorruptRecord": "unparsed"}
    )
    reason = F.when(F.isnotnull("unparsed"), "unparsable").when(
        F.isnull("mid") | F.isnull("map"), "missing_key"
    )
    return (
        raw_df.select("record", evaluate_once(parsed.alias("parsed")))
        .select("record", "parsed.*")
        .withColumns(
            {
                "stats": F.transform(F.coalesce("stats", F.array()), _map_to_line),
                "reason": reason,
            }
        )
        .drop("unparsed")
    )

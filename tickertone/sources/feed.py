"""Read the post feed written by collectors, as Parquet files of statuses or raw JSON Lines."""

from pyspark.sql import DataFrame, SparkSession

from tickertone import schemas
from tickertone.functions.json import (
    allow_duplicate_keys,
    parse_strictly,
    cast_variant_strict,
)
from tickertone.functions.sql import (
    with_columns,
    with_column_evaluated_once,
    to_aliased_columns,
)
from tickertone.functions.text import full_match
from tickertone.functions.times import parse_instant
from tickertone.sources.readers import stream_lines, stream_parquet

_REQUIRED_COLUMNS = ("post_id", "user_id", "text", "created_at", "received_at")


def parse_feed_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``raw_line`` into status columns and classify it by ``kind``.

    The kind is 'status', 'blank', 'malformed' for anything but one complete JSON object, or
    'other' for an object without valid ids, text or timestamps, such as a service notice. Optional
    fields that are missing or have the wrong type are null.
    """
    allow_duplicate_keys(lines.sparkSession)
    parse_expr = parse_strictly("raw_line", _untyped_struct_type(schemas.STATUS_JSON))
    statuses = _with_status_columns(
        with_column_evaluated_once(lines, "object", parse_expr)
    )
    has_required_fields = " AND ".join(
        f"{name} IS NOT NULL" for name in _REQUIRED_COLUMNS
    )
    is_blank = full_match("raw_line", r"(?U)\s*+")
    kind_expr = f"""
        CASE WHEN {has_required_fields} THEN 'status'
             WHEN object IS NOT NULL THEN 'other'
             WHEN {is_blank} THEN 'blank'
             ELSE 'malformed' END"""
    return with_column_evaluated_once(statuses, "kind", kind_expr).selectExpr(
        *lines.columns, "kind", *schemas.STATUS
    )


def select_statuses(parsed_lines: DataFrame) -> DataFrame:
    """Return the parsed lines that are valid statuses."""
    return parsed_lines.filter("kind = 'status'").drop("kind", "raw_line")


def select_rejected_lines(parsed_lines: DataFrame) -> DataFrame:
    """Return the raw lines that are neither statuses nor blank, with a rejection ``reason``."""
    missing_field_exprs = ", ".join(
        f"if({name} IS NULL, '{name}', NULL)" for name in _REQUIRED_COLUMNS
    )
    reason_expr = f"""
        if(kind = 'malformed', 'not a JSON object', 'no usable ' || concat_ws(', ', {missing_field_exprs}))"""
    return parsed_lines.filter("kind IN ('malformed', 'other')").selectExpr(
        "file_name", "raw_line", f"{reason_expr} AS reason"
    )


def audit_feed_lines(lines: DataFrame) -> DataFrame:
    """Count the lines of each kind and the distinct posts per file."""
    return (
        parse_feed_lines(lines)
        .groupBy("file_name")
        .agg(
            *to_aliased_columns(
                n_lines="count(*)",
                n_blank="count_if(kind = 'blank')",
                n_malformed="count_if(kind = 'malformed')",
                n_statuses="count_if(kind = 'status')",
                n_other="count_if(kind = 'other')",
                n_posts="count(DISTINCT if(kind = 'status', post_id, NULL))",
            )
        )
    )


def read_post_stream(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream statuses from the files that arrive at ``path``.

    With ``fmt='json'``, non-status lines are skipped; ``run_line_quarantine`` collects them from
    the same files.
    """
    if fmt == "parquet":
        return stream_parquet(spark, path, schemas.STATUS, files_per_batch)
    if fmt == "json":
        return select_statuses(
            parse_feed_lines(stream_lines(spark, path, files_per_batch))
        )
    raise ValueError(f"The feed is 'parquet' or 'json', not {fmt!r}")


def _with_status_columns(df: DataFrame) -> DataFrame:
    """Validate the type of each field in the parsed ``object`` and map it to its status column."""
    unnested = with_columns(
        df,
        author=f"try_cast(object.user AS {_untyped_struct_type(schemas.STATUS_JSON['user'])})",
        place=f"try_cast(object.geo AS {_untyped_struct_type(schemas.GEO)})",
    )
    field_paths = {
        "post_id": "object.id",
        **{
            name: f"object.{name}"
            for name in ("received_at", "created_at", "text", "lang")
        },
        **{name: f"place.{name}" for name in schemas.GEO},
        **{
            name: f"author.{name.removeprefix('user_')}"
            for name in ("user_id", *schemas.PROFILE)
        },
    }
    dtypes = {**schemas.STATUS, **schemas.GEO, **schemas.PROFILE}
    time_columns = [name for name in field_paths if dtypes[name] == "timestamp"]
    cast_exprs = {
        name: cast_variant_strict(
            field_path, "string" if name in time_columns else dtypes[name]
        )
        for name, field_path in field_paths.items()
    }
    flattened = with_columns(
        with_columns(unnested, **cast_exprs),
        **{name: parse_instant(name) for name in time_columns},
    )
    return with_columns(
        flattened,
        geo=f"struct({', '.join(schemas.GEO)})",
        profile=f"struct({', '.join(schemas.PROFILE)})",
    )


def _untyped_struct_type(schema: schemas.Schema) -> str:
    """Return a struct type with the schema's fields as variants, which accept any JSON value."""
    return schemas.sql_type(dict.fromkeys(schema, "variant"))

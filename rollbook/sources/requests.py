"""JSON request bodies and JSON rows as typed records.

A body is parsed twice by Spark's JSON reader, into ``map<string,string>``
(which keeps a number's JSON text, ``50.0`` stays ``50.0``) and into
``map<string,variant>`` (which tells a string from a number, a boolean, null
or a nested value). Both passes run in the JVM; no Python sees a row.
Malformed text and bodies of the wrong shape come back NULL and are reported
instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.values import is_plain_decimal
from rollbook.specs import TableSpec

ARRAY_ROUTES = ("add", "update", "create")
OBJECT_ROUTES = ("insert",)

_NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def _kinds(vals: Column) -> Column:
    """Map of field name to its kind: null, string, number, or other (boolean, object, array)."""
    types = F.transform_values(vals, lambda _, v: F.schema_of_variant(v))
    return F.transform_values(
        types,
        lambda _, t: F.when(t == "VOID", F.lit("null")).when(t == "STRING", F.lit("string"))
        .when(t.rlike(_NUMBER_TYPES), F.lit("number")).otherwise(F.lit("other")),
    )


def _texts(text: Column, vals: Column) -> Column:
    """``text`` with the number NaN as ``NaN``; Spark's JSON text of it is quoted."""
    is_nan = lambda k, v: (v == '"NaN"') & (F.schema_of_variant(F.try_element_at(vals, k)) == "DOUBLE")
    return F.transform_values(text, lambda k, v: F.when(is_nan(k, v), F.lit("NaN")).otherwise(v))


def with_kinds(rows: DataFrame, text: Column, vals: Column, **more: Column) -> DataFrame:
    """Add the fields of a JSON object as ``text``, ``vals`` and ``kinds`` maps.

    Kinds and texts are settled here, once per record, so that an expression
    over many fields stays a few lookups. Spark compiles a long expression to
    a method that the JVM doesn't optimize, which is several times slower.
    """
    return once(rows, text=_texts(text, vals), kinds=_kinds(vals), **more)


STRICT = {"allowSingleQuotes": "false"}


def whole_json(text: Column, kind: str) -> Column:
    """``text`` as ``kind``; NULL unless all of it is one JSON value.

    The parser stops where the first value ends and ignores what follows. As a
    field of an object and as an item of a list, with what follows it closed
    off in two ways, only a single value reads as one in both.
    """
    field = F.from_json(F.concat(F.lit('{"value":'), text, F.lit("}")), f"value {kind}", STRICT)["value"]
    items = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", STRICT)
    return F.when(F.size(items) == 1, field)


def once(rows: DataFrame, **values: Column) -> DataFrame:
    """``rows`` with the columns ``values``, each computed once per row.

    A filter on plain columns moves below them and then computes them again for
    every mention, which for JSON means dozens of parses. It can't move below
    the generator of a one-item list.
    """
    return rows.select("*", F.inline(F.array(F.struct(*[v.alias(name) for name, v in values.items()]))))


def parse_request_bodies(requests: DataFrame) -> DataFrame:
    """Add ``body_ok`` and ``records``: an array of (text, vals) structs, one per record.

    Array routes need a JSON array of objects; ``insert`` needs one object,
    treated as a one-record array. Anything else gives ``body_ok`` false.
    """
    is_array = F.col("route").isin(*ARRAY_ROUTES)
    body = F.col("body")
    arr_text, arr_vals = whole_json(body, "array<map<string,string>>"), whole_json(body, "array<map<string,variant>>")
    obj_text, obj_vals = whole_json(body, "map<string,string>"), whole_json(body, "map<string,variant>")
    text = F.when(is_array, arr_text).otherwise(F.when(obj_text.isNotNull(), F.array(obj_text)))
    vals = F.when(is_array, arr_vals).otherwise(F.when(obj_vals.isNotNull(), F.array(obj_vals)))
    parsed = once(requests, _text=text, _vals=vals)
    ok = (
        F.col("_text").isNotNull()
        & F.col("_vals").isNotNull()
        & ~F.exists("_text", lambda m: m.isNull())
        & (F.size("_text") == F.size("_vals"))
    )
    return parsed.withColumn("body_ok", F.coalesce(ok, F.lit(False))).withColumn(
        "records", F.when(F.col("body_ok"), F.arrays_zip(F.col("_text").alias("text"), F.col("_vals").alias("vals")))
    ).drop("_text", "_vals")


def explode_records(parsed: DataFrame, keep: list[str]) -> DataFrame:
    """One row per record: ``keep`` columns, ``item_no`` (1-based), ``text``, ``vals`` and ``kinds`` maps."""
    records = parsed.where("body_ok").select(*keep, F.posexplode("records").alias("_pos", "_rec")).select(
        *keep,
        (F.col("_pos") + 1).cast("int").alias("item_no"),
        F.col("_rec.text").alias("_text"),
        F.col("_rec.vals").alias("vals"),
    )
    return with_kinds(records, F.col("_text"), F.col("vals")).drop("_text")


def parse_json_object(col: Column | str) -> tuple[Column, Column]:
    """(text map, variant map) of a JSON object column; both NULL when it is not one."""
    c = F.col(col) if isinstance(col, str) else col
    return whole_json(c, "map<string,string>"), whole_json(c, "map<string,variant>")


def with_json_fields(rows: DataFrame, column: str) -> DataFrame:
    """Add the JSON object in ``column`` as ``text``, ``vals`` and ``kinds`` maps, and whether it ``parsed``."""
    text, vals = parse_json_object(column)
    parsed = F.col("_text").isNotNull() & F.col("vals").isNotNull()
    return with_kinds(once(rows, _text=text, vals=vals), F.col("_text"), F.col("vals"), parsed=parsed).drop("_text")


# Field views over a record with ``text``, ``vals`` and ``kinds`` maps.

def field_kind(field: str) -> Column:
    """absent, null, string, number, or other (boolean, object, array; any field of text that isn't a record)."""
    unread = F.when(F.col("kinds").isNull(), F.lit("other"))
    return F.coalesce(F.try_element_at(F.col("kinds"), F.lit(field)), unread, F.lit("absent"))


def field_text(field: str) -> Column:
    """A field as text: a string decoded, a number's or boolean's JSON text, NULL for null."""
    return F.try_element_at(F.col("text"), F.lit(field))


def field_double(field: str, vals: str = "vals") -> Column:
    """A JSON number field as a double."""
    return F.try_variant_get(F.try_element_at(F.col(vals), F.lit(field)), "$", "double")


def score_value(field: str) -> Column:
    """A score given as a JSON number or as plain decimal text; NULL otherwise."""
    kind = field_kind(field)
    txt = field_text(field)
    return F.when(kind == "number", field_double(field)).when(
        (kind == "string") & is_plain_decimal(txt), txt.try_cast("double")
    )


def update_field_errors(spec: TableSpec, key_optional: bool = False, date_parser=None, nan_is_null: bool = False) -> Column:
    """The update-schema errors of a record, in table column order.

    Every field must be present and non-null; text takes a JSON string or
    number, a date ``yyyy-MM-dd`` text of a real date, a score a JSON number
    or plain decimal text. With ``key_optional`` an absent key is allowed.
    ``date_parser`` replaces the strict date rule; with ``nan_is_null`` a
    JSON NaN counts as null (as the grid editor shows it).
    """
    from rollbook.functions.values import strict_iso_date

    strict_iso_date = date_parser or strict_iso_date
    errs = []
    for c, t in spec.columns:
        kind = field_kind(c)
        if nan_is_null:
            kind = F.when(is_nan_field(c), F.lit("null")).otherwise(kind)
        txt = field_text(c)
        if t == "string":
            ok_type = kind.isin("string", "number")
        elif t == "date":
            ok_type = (kind == "string") & strict_iso_date(txt).isNotNull()
        else:
            ok_type = (kind == "number") | ((kind == "string") & is_plain_decimal(txt))
        err = (
            F.when(kind == "absent", F.lit(f"{c}: missing"))
            .when(kind == "null", F.lit(f"{c}: null"))
            .when(~ok_type, F.lit(f"{c}: type"))
        )
        if key_optional and c == spec.key:
            err = F.when(kind != "absent", err)
        errs.append(err)
    return F.array_compact(F.array(*errs))


def is_nan_field(field: str) -> Column:
    """True when the field holds a JSON NaN."""
    return F.coalesce((field_kind(field) == "number") & (field_text(field) == "NaN"), F.lit(False))


def is_blank_field(field: str) -> Column:
    """Absent, null, "" or NaN; ``0`` and ``" "`` are values."""
    kind = field_kind(field)
    return kind.isin("absent", "null") | ((kind == "string") & (field_text(field) == "")) | is_nan_field(field)


def update_values(spec: TableSpec, date_parser=None) -> list[Column]:
    """Typed table values of a record that passed :func:`update_field_errors`."""
    from rollbook.functions.values import strict_iso_date

    strict_iso_date = date_parser or strict_iso_date
    out = []
    for c, t in spec.columns:
        if t == "string":
            out.append(field_text(c).alias(c))
        elif t == "date":
            out.append(strict_iso_date(field_text(c)).alias(c))
        else:
            out.append(score_value(c).alias(c))
    return out


def loose_values(spec: TableSpec) -> list[Column]:
    """Typed values of a loose record: absent or null text is "", dates by the date rule, a missing score 0.0.

    A score that is neither a JSON number nor plain decimal text gives NULL
    here; :func:`loose_score_ok` reports it.
    """
    from rollbook.functions.values import parse_date_text

    out = []
    for c, t in spec.columns:
        kind = field_kind(c)
        if t == "string":
            out.append(F.when(kind.isin("absent", "null"), F.lit("")).otherwise(field_text(c)).alias(c))
        elif t == "date":
            out.append(F.when(kind.isin("absent", "null"), F.lit(None).cast("date")).otherwise(parse_date_text(field_text(c))).alias(c))
        else:
            out.append(F.when(kind.isin("absent", "null"), F.lit(0.0)).otherwise(score_value(c)).alias(c))
    return out


def loose_score_ok(spec: TableSpec) -> Column:
    """True when every score of a loose record is absent, null, a number or plain decimal text."""
    ok = F.lit(True)
    for c in spec.double_columns:
        kind = field_kind(c)
        ok = ok & (kind.isin("absent", "null") | score_value(c).isNotNull())
    return ok

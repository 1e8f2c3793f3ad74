"""Validation and typed projection of crawl metadata documents.

Every crawl record carries the JSON document of one fetch. The ingest keeps
a record only when the fetch succeeded and returned HTML; it *drops* records
whose fields say otherwise and *counts as errors* records it cannot read
(bad JSON, an explicit null, a value of the wrong kind). Parsing is done once
per record with Spark's Variant type, so every later check is a cheap field
lookup inside generated code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from linkrank.functions.text import java_trim

KEEP, DROP, ERROR = "keep", "drop", "error"

# A repeated key in a document counts by its last occurrence. Spark reads
# this setting whenever it resolves a parse expression -- also when it
# re-resolves one side of a self-join -- so it is set on the session for as
# long as it lives, not only while a plan is built.
_DUPLICATE_KEYS = "spark.sql.variant.allowDuplicateKeys"


def last_key_wins(spark) -> None:
    """Let JSON parsing on this session keep the last of repeated keys."""
    if spark.conf.get(_DUPLICATE_KEYS, "false") != "true":
        spark.conf.set(_DUPLICATE_KEYS, "true")


# The document is parsed inside a two-element array that ends with this
# marker (written as a JSON escape). Spark's parser stops after a valid
# prefix and ignores the rest, so a document followed by anything -- text,
# another value, a closing bracket -- fails to parse, leaves the marker out
# of place, or adds elements.
_END_MARKER = "\x00end-of-record"
_END_MARKER_JSON = ',"\\u0000end-of-record"]'


# A number as the value of a field that is read as text.
_NUMBER_FIELD = (r'("(?:href|text|disposition|type)"[ \t\n\r]*:[ \t\n\r]*)'
                 r"(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)"
                 r"(?=[ \t\n\r]*[,}])")

# Found in every text with such a field, and quick to look for: few colons stand before a number.
_MAYBE_NUMBER_FIELD = (r':(?=[ \t\n\r]*[-0-9])'
                       r'(?:(?<=(?:href|text|disposition|type)":)|(?<=[ \t\n\r]:))')


def _numbers_as_text(text: Column) -> Column:
    """Quote such numbers, as parsing would turn 1.50 into 1.5."""
    return F.when(text.rlike(_MAYBE_NUMBER_FIELD),
                  F.regexp_replace(text, _NUMBER_FIELD, '$1"$2"')).otherwise(text)


def _wrapped(text: Column) -> Column:
    """Parse ``[<text>,<marker>]`` once; element 0 is the document."""
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(_END_MARKER_JSON)))


def _one_object_document(text: Column, wrapped: Column) -> Column:
    """True when the text is a single JSON value with an object root."""
    marker = F.try_variant_get(wrapped, "$[1]", "string")
    return (wrapped.isNotNull()
            & F.coalesce(marker == _END_MARKER, F.lit(False))
            & F.try_variant_get(wrapped, "$[2]", "variant").isNull()
            & text.rlike(r"^[ \t\n\r]*\{"))


def _variant(expr: str) -> Column:
    return F.expr(expr)


def _not_scalar(field: str) -> str:
    """SQL for 'the variant is JSON null, an object or an array'."""
    return (f"(is_variant_null({field}) OR "
            f"left(schema_of_variant({field}), 5) IN ('OBJEC', 'ARRAY'))")


def _text(field: str) -> str:
    return f"try_variant_get({field}, '$', 'string')"


def _field(path: str, kind: str) -> str:
    """SQL for a field of the document, taken from the wrapped parse without copying the rest."""
    return f"try_variant_get(_w, '$[0].{path}', '{kind}')"


def _integer(name: str) -> str:
    kind = f"schema_of_variant({_field(name, 'variant')})"
    return f"IF({kind} = 'BIGINT', {_field(name, 'bigint')}, NULL)"


def classify_records(records: DataFrame, json_col: str = "json",
                     anchors: bool = False, integers: Sequence[str] = ()) -> DataFrame:
    """Label every record keep, drop or error and project its fields.

    Adds ``outcome``, ``disposition`` (trimmed, upper-cased), ``content_type``
    (trimmed, lower-cased, only once a successful fetch is seen) and
    ``hrefs`` (raw href texts of a kept record in document order, empty when
    the document has no links field). Error rows carry nulls. All input
    columns are kept, so callers can prune what they do not need. With
    ``anchors`` a column of that name holds the (href, text) of every link of
    a kept record; a text that is not a string, number or boolean is null. Each
    name in ``integers`` adds that field of the document as a column, null unless
    it is a 64-bit integer without fraction or exponent.
    """
    last_key_wins(records.sparkSession)
    parsed = records.withColumn("_w", _wrapped(_numbers_as_text(F.col(json_col))))
    fields = parsed.withColumns({
        "_complete": _one_object_document(F.col(json_col), F.col("_w")),
        "_disp": _variant(_field("disposition", "variant")),
        "_cobj": _variant(_field("content", "struct<type:variant>")),
        "_hrefs": _variant(_field("content.links", "array<struct<href:string>>")),
        **{name: _variant(_integer(name)) for name in integers},
    })

    # Where every link has an href that can only be a scalar, the texts are all it takes.
    # Otherwise (an object or array also reads as text) each link is looked at by itself.
    plain = "false" if anchors else (
        "coalesce(forall(_hrefs, e -> e.href IS NOT NULL AND left(e.href, 1) NOT IN ('{', '[')), false)")
    link = "struct<href:variant,text:variant>" if anchors else "struct<href:variant>"
    checks = fields.withColumn("_plain", _variant(plain)).withColumns({
        "_disp_err": _variant(_not_scalar("_disp")),
        "_disp_norm": F.upper(java_trim(_variant(_text("_disp")))),
        "_type_err": _variant(_not_scalar("_cobj.type")),
        "_type_norm": F.lower(java_trim(_variant(_text("_cobj.type")))),
        "_no_content": _variant(f"_cobj IS NULL AND {_field('content', 'variant')} IS NULL"),
        "_no_links": _variant(f"_hrefs IS NULL AND {_field('content.links', 'variant')} IS NULL"),
        "_elems": _variant(
            f"IF(_plain, NULL, transform({_field('content.links', 'array<variant>')}, "
            f"l -> try_variant_get(l, '$', '{link}')))"),
    }).drop("_w")

    elem_err = _variant(
        "NOT _plain AND exists(_elems, e -> e IS NULL OR "
        f"(e.href IS NOT NULL AND {_not_scalar('e.href')}))")
    c = F.col
    outcome = (
        F.when(~c("_complete"), F.lit(ERROR))
        .when(c("_disp").isNull(), F.lit(DROP))
        .when(c("_disp_err"), F.lit(ERROR))
        .when(c("_disp_norm") != "SUCCESS", F.lit(DROP))
        .when(c("_no_content"), F.lit(DROP))
        .when(c("_cobj").isNull(), F.lit(ERROR))
        .when(c("_cobj.type").isNull(), F.lit(DROP))
        .when(c("_type_err"), F.lit(ERROR))
        .when(c("_type_norm") != "html-doc", F.lit(DROP))
        .when(c("_no_links"), F.lit(KEEP))
        .when(c("_hrefs").isNull(), F.lit(ERROR))
        .when(elem_err, F.lit(ERROR))
        .otherwise(F.lit(KEEP)))
    hrefs = _variant(
        "IF(_plain, _hrefs.href, transform(filter(_elems, e -> e.href IS NOT NULL), "
        f"e -> {_text('e.href')}))")

    labelled = checks.withColumn("outcome", outcome)
    if anchors:
        labelled = labelled.withColumn("anchors", F.when(
            c("outcome") == KEEP, _variant(
                f"transform(_elems, e -> struct({_text('e.href')} AS href, "
                f"IF({_not_scalar('e.text')}, NULL, {_text('e.text')}) AS text))")))
    is_error = c("outcome") == ERROR
    reached_type = (c("_disp_norm") == "SUCCESS") & c("_cobj").isNotNull()
    return labelled.withColumns({
        "disposition": F.when(~is_error, c("_disp_norm")),
        "content_type": F.when(~is_error & reached_type, c("_type_norm")),
        "hrefs": F.when(
            c("outcome") == KEEP,
            F.coalesce(hrefs, F.array().cast("array<string>"))),
    }).drop(*[n for n in labelled.columns if n.startswith("_")])


def clean_links(hrefs: Column) -> Column:
    """Trim every href (characters up to U+0020) and drop blank ones."""
    return F.filter(F.transform(hrefs, java_trim), lambda h: h != "")


def kept_captures(records: DataFrame, keep_hrefs: bool = False,
                  observation: Observation | None = None) -> DataFrame:
    """Kept records with their cleaned out-links, one row per record.

    Columns of the input are kept (minus ``json``) and ``links`` is added:
    every trimmed, non-blank href in document order, repeats kept. With
    ``keep_hrefs`` the raw href texts stay too, as ``hrefs``. An
    ``observation`` receives ``error_records``, the number of records that
    failed to parse, when the first action over the result completes; the
    count rides along that action, so it costs no extra scan.
    """
    classified = classify_records(records)
    if observation is not None:
        classified = classified.observe(
            observation, F.count_if(F.col("outcome") == ERROR)
            .alias("error_records"))
    dropped = ["json", "outcome", "disposition", "content_type"]
    if not keep_hrefs:
        dropped.append("hrefs")
    return only_kept(classified.withColumn(
        "links", F.when(F.col("outcome") == KEEP,
                        clean_links(F.col("hrefs"))))).drop(*dropped)


def only_kept(classified: DataFrame) -> DataFrame:
    """Rows of classified records whose outcome is 'keep'.

    A plain filter on the outcome would be pushed below the projections that
    compute it, so every document would be parsed once for the filter and
    once more for the columns. Here the outcome becomes a one-element array,
    exploded with ``explode_outer`` (which, unlike ``explode``, gets no
    inferred filter pushed into the parse), and the rows are selected on the
    exploded value, a filter the optimizer cannot move below the explode.
    """
    flag = F.array(F.col("outcome") == KEEP)
    return (classified.withColumn("_keep", F.explode_outer(flag))
            .filter(F.col("_keep")).drop("_keep"))


def error_records(records: DataFrame) -> DataFrame:
    """The records the ingest cannot read, whole and unchanged."""
    classified = classify_records(records)
    return classified.filter(F.col("outcome") == ERROR).select(*records.columns)

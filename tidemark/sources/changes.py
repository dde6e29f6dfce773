"""Change records of the operational user tables, as landed from the database log.

A landed change carries a log position ``lsn``, an operation (``r`` snapshot
read, ``c`` create, ``u`` update, ``d`` delete), its origin ``source`` (schema,
table, commit time), and the key and row images as JSON text. Redelivered
copies repeat an ``lsn``. This module routes and unwraps those records and
decodes them into one long changelog keyed by user and section:

    (user_id bigint, section string, payload string, seq bigint, updated_at timestamp)

Everything is a narrow projection over the scan, except explicit
de-duplication by ``lsn``, which hashes on a near-unique key and so never
concentrates a hot user in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import jsonx as J
from tidemark.operators.common import spread

# The four operational tables hold one section each: user_<section>.
SECTIONS = ("profile", "preferences", "privacy", "compliance")
SOURCE_SCHEMA = "public"
TOPIC_PREFIX = "user_domain"
# Operations that carry an after-image, and the delete operation.
UPSERT_OPS = ("r", "c", "u")
DELETE_OP = "d"


def section_tables(sections=SECTIONS) -> list[str]:
    return [f"user_{s}" for s in sections]


def route(changes: DataFrame, tables: list[str], prefix: str = TOPIC_PREFIX) -> DataFrame:
    """Keep changes of the allow-listed ``schema.table`` names and label each with
    its topic ``<prefix>.<schema>.<table>`` (exact, case-sensitive match)."""
    qualified = F.concat_ws(".", F.col("source.schema"), F.col("source.table"))
    return (changes.filter(qualified.isin(list(tables)))
            .withColumn("topic", F.concat_ws(".", F.lit(prefix), qualified)))


def dedupe_positions(changes: DataFrame) -> DataFrame:
    """One row per log position: redelivered copies share an ``lsn`` and all columns."""
    return changes.dropDuplicates(["lsn"])


def section_rows(changes: DataFrame, schema: str = SOURCE_SCHEMA, sections=SECTIONS) -> DataFrame:
    """Changes of the section tables of one schema, with a ``section`` column."""
    tables = section_tables(sections)
    rows = changes.filter((F.col("source.schema") == schema) & F.col("source.table").isin(tables))
    # Spread a scan that arrived in too few splits before the per-row JSON work;
    # hashing on lsn also serves the de-duplication by lsn that often follows.
    return spread(rows, "lsn").withColumn("section", F.expr("substring(source.table, 6)"))


def _section_field(after: Column, sections=SECTIONS) -> Column:
    """The after-image's field named by the row's section (a variant)."""
    expr = None
    for s in sections:
        f = J.field(after, s)
        expr = F.when(F.col("section") == s, f) if expr is None else expr.when(F.col("section") == s, f)
    return expr


def _original_text(sections=SECTIONS) -> Column:
    """The section field's original JSON text in the after-image (objects keep their key order)."""
    original = None
    for s in sections:
        g = F.get_json_object(F.col("after_json"), f"$.{s}")
        original = F.when(F.col("section") == s, g) if original is None else original.when(F.col("section") == s, g)
    return original


def user_id_of_upsert(after: Column, key: Column) -> Column:
    """after.user_id, else after.id, else key.user_id; exact 64-bit."""
    return F.coalesce(J.exact_long(J.field(after, "user_id")),
                      J.exact_long(J.field(after, "id")),
                      J.exact_long(J.field(key, "user_id")))


def user_id_of_delete(key: Column, before: Column) -> Column:
    """key.user_id, else before.user_id; exact 64-bit."""
    return F.coalesce(J.exact_long(J.field(key, "user_id")),
                      J.exact_long(J.field(before, "user_id")))


def decode(rows: DataFrame, sections=SECTIONS) -> DataFrame:
    """Decode section changes (output of :func:`section_rows`).

    Adds: ``is_delete``; ``after_is_object``; ``user_id``; ``value`` (the section
    value as JSON text under the merge rules); ``payload`` (the section field as
    text, verbatim); ``value_is_text_object`` (the field is JSON text of an
    object, the form enrichment expects); ``address`` (text address of such a
    profile); ``has_fields`` (the field is an object or JSON text of one); ``updated_at`` (after-image micros as timestamp); ``ts`` (commit time).

    The work is staged so that each JSON text is parsed once and each field's
    type is computed once: Spark does not inline an expensive expression into
    several uses of it, so every stage is evaluated a single time per row.
    """
    base = ["lsn", "op", "section", "key_json", "after_json", "received_at", "ts", "is_delete"]
    parsed = rows.select(
        "lsn", "op", "section", "key_json", "after_json", "received_at", "before_json",
        F.col("source.ts").alias("ts"), (F.col("op") == DELETE_OP).alias("is_delete"),
        J.parse("after_json").alias("_after"))
    fields = parsed.select(
        *base, "before_json", "_after",
        (F.col("_after").isNotNull() & F.col("after_json").rlike(J.OBJECT_START)).alias("after_is_object"),
        _section_field(F.col("_after"), sections).alias("_sec"))
    typed = fields.select(
        *base, "before_json", "_after", "after_is_object", "_sec",
        J.vtype(F.col("_sec")).alias("_sec_type"))
    is_text = F.coalesce(F.col("_sec_type") == "STRING", F.lit(False))
    texts = typed.select(
        *base, "before_json", "_after", "after_is_object", "_sec", "_sec_type",
        F.when(is_text, F.try_variant_get(F.col("_sec"), "$", "string")).alias("_sec_text"))
    inner = texts.select(
        *base, "before_json", "_after", "after_is_object", "_sec", "_sec_type", "_sec_text",
        J.parse("_sec_text").alias("_inner"))
    key = J.parse("key_json")
    before = J.parse("before_json")
    sec = F.col("_sec")
    is_text = F.coalesce(F.col("_sec_type") == "STRING", F.lit(False))
    inner_is_object = (F.col("_inner").isNotNull() & F.col("_sec_text").rlike(J.OBJECT_START))
    value = (F.when(sec.isNull(), F.col("after_json"))
             .when(J.is_vnull(sec), F.lit(None).cast("string"))
             .when(is_text & F.col("_inner").isNotNull(), F.col("_sec_text"))
             .when(is_text, J.to_text(sec))
             .otherwise(F.coalesce(_original_text(sections), J.to_text(sec))))
    payload = (F.when(sec.isNull(), F.col("after_json"))
               .when(is_text, F.col("_sec_text"))
               .when(J.is_vnull(sec), F.lit("null"))
               .otherwise(F.coalesce(_original_text(sections), J.to_text(sec))))
    return inner.select(
        *base, "after_is_object",
        F.when(F.col("is_delete"), user_id_of_delete(key, before))
         .otherwise(user_id_of_upsert(F.col("_after"), key)).alias("user_id"),
        value.alias("value"),
        payload.alias("payload"),
        F.coalesce(is_text & inner_is_object, F.lit(False)).alias("value_is_text_object"),
        F.when(inner_is_object, J.as_string(J.field(F.col("_inner"), "address"))).alias("address"),
        F.coalesce(F.col("_sec_type").startswith("OBJECT") | (is_text & inner_is_object), F.lit(False)).alias("has_fields"),
        F.timestamp_micros(J.exact_long(J.field(F.col("_after"), "updated_at"))).alias("updated_at"),
    )


def is_accepted() -> Column:
    """An upsert the event builder can use: r/c/u with an object after-image and a user id."""
    return F.col("op").isin(*UPSERT_OPS) & F.col("after_is_object") & F.col("user_id").isNotNull()


def counts_as_version(deletes: str = "drop") -> Column:
    """Changes that are versions of a section: accepted upserts, and with
    ``deletes='apply'`` also deletes whose user is known."""
    ok = is_accepted()
    if deletes == "apply":
        ok = ok | (F.col("is_delete") & F.col("user_id").isNotNull())
    return F.coalesce(ok, F.lit(False))


def is_builder_change() -> Column:
    """Accepted changes the enriching builder keeps: profiles must be usable."""
    return F.coalesce(is_accepted() & ((F.col("section") != "profile") | is_usable_profile()), F.lit(False))


def accepted(decoded: DataFrame) -> DataFrame:
    """Upserts the event builder can use: r/c/u with an object after-image and a user id."""
    return decoded.filter(is_accepted())


def is_usable_profile() -> Column:
    """A profile change that enrichment can use: JSON text of an object with a text address."""
    return F.col("value_is_text_object") & F.col("address").isNotNull()


def reject_reason(enrich: bool = True) -> Column:
    """Why an upsert change cannot be used (NULL when it can), first reason that applies."""
    reason = (F.when(~F.col("after_is_object"), F.lit("bad_json"))
              .when(F.col("user_id").isNull(), F.lit("no_user_id")))
    if enrich:
        reason = reason.when((F.col("section") == "profile") & ~is_usable_profile(),
                             F.lit("bad_profile"))
    return reason


def builder_changes(decoded: DataFrame) -> DataFrame:
    """Accepted changes the enriching event builder keeps: profiles must be usable."""
    return decoded.filter(is_builder_change())


def cdc_route(changes: DataFrame, tables=None, prefix: str = TOPIC_PREFIX) -> DataFrame:
    """Routed changes, one per log position: topic, lsn, op and the row images."""
    tables = tables or [f"{SOURCE_SCHEMA}.{t}" for t in section_tables()]
    return (dedupe_positions(route(changes, tables, prefix))
            .select("topic", "lsn", "op", "key_json", "before_json", "after_json"))


def cdc_capture(changes: DataFrame, tables=None, prefix: str = TOPIC_PREFIX,
                deletes: str = "drop") -> DataFrame:
    """Topic messages of the captured tables: after-images keyed by user.

    Deletes are dropped by default (``deletes='drop'``); with ``'keep'`` they
    are published with a null value, as log-compaction tombstones.
    """
    tables = tables or [f"{SOURCE_SCHEMA}.{t}" for t in section_tables()]
    routed = route(changes, tables, prefix)
    if deletes == "drop":
        # Copies of one lsn are identical, so filtering before de-duplication is safe
        # and keeps deletes out of the shuffle.
        routed = routed.filter(F.col("op") != DELETE_OP)
    return (dedupe_positions(routed)
            .select("topic", "lsn", F.col("key_json").alias("msg_key"),
                    F.col("after_json").alias("msg_value"), F.col("source.ts").alias("commit_ts")))


def unwrap(changes: DataFrame, deletes: str = "drop", dedupe: bool = True) -> tuple[DataFrame, DataFrame]:
    """The long changelog of the section tables, and the rejects with a reason.

    ``deletes='drop'`` leaves deletes out; ``'apply'`` keeps them as rows with a
    NULL payload, so later reductions can clear the section. Changes are
    decoded first and redelivered copies (which decode alike) removed after,
    so the de-duplication shuffles decoded rows rather than raw images.
    ``dedupe=False`` keeps copies, for consumers that reduce by position anyway.
    """
    decoded = decode(section_rows(changes)).select(
        "lsn", "section", "user_id", "payload", "updated_at", "is_delete",
        reject_reason(enrich=False).alias("reason"))
    if dedupe:
        decoded = decoded.dropDuplicates(["lsn"])
    keep = ~F.col("is_delete") & F.col("reason").isNull()
    if deletes == "apply":
        keep = keep | (F.col("is_delete") & F.col("user_id").isNotNull())
    rows = decoded.filter(keep).select(
        "user_id", "section",
        F.when(~F.col("is_delete"), F.col("payload")).alias("payload"),
        F.col("lsn").alias("seq"),
        F.when(~F.col("is_delete"), F.col("updated_at")).alias("updated_at"))
    rejects = (decoded.filter(~F.col("is_delete") & F.col("reason").isNotNull())
               .select("lsn", "section", "reason"))
    return rows, rejects


def cdc_unwrap(changes: DataFrame, deletes: str = "drop", dedupe: bool = True) -> DataFrame:
    return unwrap(changes, deletes, dedupe)[0]


def change_quarantine(changes: DataFrame, enrich: bool = True) -> DataFrame:
    """Upsert changes the event builder cannot use, with the first reason that applies.

    Decoded to three narrow columns before redelivered copies are removed.
    """
    decoded = decode(section_rows(changes))
    narrow = decoded.select("lsn", "section", F.when(~F.col("is_delete"), reject_reason(enrich)).alias("reason"))
    return narrow.dropDuplicates(["lsn"]).filter(F.col("reason").isNotNull())


def changelog_read(changes: DataFrame, section: str = "preferences") -> tuple[DataFrame, DataFrame]:
    """One section's keyed change messages decoded, and the undecodable ones.

    Works on a batch or a streaming DataFrame; deletes (no after-image) are dropped.
    """
    rows = section_rows(changes, sections=(section,)).filter(F.col("after_json").isNotNull())
    after = J.parse("after_json")
    key = J.parse("key_json")
    ok = J.is_object_text("after_json")
    decoded = rows.filter(ok).select(
        "lsn", F.col("key_json").alias("key"),
        user_id_of_upsert(after, key).alias("user_id"),
        F.col("after_json").alias("record"))
    rejects = rows.filter(~ok).select("lsn", F.lit("bad_json").alias("reason"))
    return decoded, rejects

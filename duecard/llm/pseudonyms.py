"""Replace personal data (PII) in a corpus with surrogates, using only built-in Spark functions.

All mentions of an entity get the same surrogate across the corpus, formatted to match each mention.
Different entities never share a surrogate, and no surrogate is a real value from the corpus.
The mapping is determined solely by the key and the corpus, and cannot be derived without the key.
"""

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duecard.llm.entities import (
    SECRET_LABEL,
    canonicalize_entity,
    has_entities,
    classify_mention,
    build_mention_pattern,
    extract_person_names,
    resolve_name_role,
)
from duecard.llm.frames import (
    ROW_KEY,
    broadcast_if_small,
    join_on_row_key,
    select_keyed_texts,
    sanitize_text,
)
from duecard.llm.gazetteer import find_people_by_given_name
from duecard.llm.surrogates import hmac_seed, propose_surrogate, match_mention_format
from duecard.operators.keyed import skew_join, union_all
from duecard.sources.scratch import (
    materialize,
    materialize_with_metric,
    scratch_path,
    scratch_scope,
)

_log = logging.getLogger(__name__)

# Candidate surrogates generated per entity in each pass. The first available one is assigned.
_ATTEMPTS_PER_PASS = 4
_MAX_PASSES = 16

# The same word is a distinct entity as a female name, male name or surname. Other kinds have an empty role.
_ENTITY_KEY = ["kind", "entity", "role"]

# Bytes of mention text that count as one narrow row when estimating broadcast size.
_NARROW_ROW_BYTES = 64


def pseudonymize(
    docs: DataFrame, key: bytes, given_names: DataFrame | None = None
) -> DataFrame:
    """Replace PII in `text` and add `surrogates`, the zero-based (kind, start, stop) spans in the new text.

    The kinds are those in `entities.PATTERNS`, plus 'name'. Texts without PII, including null and empty
    texts, are unchanged. Texts of any length are rewritten in full.
    Each input row produces one output row, and ids may be null or duplicated.
    Other columns pass through, but an existing `surrogates` column is replaced. The key is visible in
    query plans. Scratch tables containing real values are deleted before this function returns.

    `given_names` (name, gender) also detects people with no title or cue. See `gazetteer.find_people_by_given_name`.
    """
    if not key:
        raise ValueError("the key must not be empty")
    spark = docs.sparkSession
    path = scratch_path(spark, "replacements")
    with scratch_scope(spark):
        mentions = materialize(_extract_mentions(_with_person_names(docs, given_names)))
        entities = mentions.dropna(subset="kind").select(_ENTITY_KEY).distinct()
        edits = _collect_edits_by_document(
            skew_join(
                mentions, assign_surrogates(materialize(entities), key), _ENTITY_KEY
            )
        )
        size = mentions.select(_estimate_narrow_row_count(F.col("written"))).first()[0]
        edits.write.parquet(path)

    joined, match_col = join_on_row_key(
        docs, broadcast_if_small(spark.read.schema(edits.schema).parquet(path), size)
    )
    doc_edits = F.col(match_col)["edits"]
    gaps = F.split(sanitize_text(), build_mention_pattern(F.col(match_col)["names"]))
    rewritten = F.concat_ws(
        "",
        F.zip_with(
            gaps, doc_edits["match"], lambda gap, match: F.concat_ws("", gap, match)
        ),
    )
    text = F.when(doc_edits.isNull(), F.col("text")).otherwise(rewritten)
    spans = F.filter(doc_edits["span"], lambda span: span["kind"].isNotNull())
    return joined.withColumns(
        {"text": text, "surrogates": F.coalesce(spans, F.array())}
    ).drop(match_col)


def assign_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """Add a `surrogate` to the distinct `entities` (kind, entity, role), one-to-one within each kind.

    A candidate is rejected if it is a real value or is already assigned. Collisions are resolved by
    earliest attempt, then lowest seed. Unassigned entities are retried in the next pass.
    """
    surrogate_key = ["kind", "surrogate"]
    entities = entities.fillna({"role": ""})
    reserved = [entities.select("kind", F.col("entity").alias("surrogate"))]
    assigned = []
    pending = entities
    for start in range(0, _MAX_PASSES * _ATTEMPTS_PER_PASS, _ATTEMPTS_PER_PASS):
        # Generating candidates costs far more than reading entities, so repartition for full parallelism.
        repartitioned = pending.repartition(
            int(entities.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            "entity",
        )
        attempts = repartitioned.withColumn(
            "attempt", F.explode(F.lit(list(range(start, start + _ATTEMPTS_PER_PASS))))
        )
        seeded = attempts.withColumn(
            "seed", hmac_seed(key, *map(F.col, ("kind", "role", "attempt", "entity")))
        )
        candidates = seeded.withColumn(
            "surrogate",
            propose_surrogate(*map(F.col, (*_ENTITY_KEY, "seed", "attempt"))),
        )
        available = candidates.join(union_all(reserved), surrogate_key, "left_anti")
        winners = available.groupBy(surrogate_key).agg(
            F.min(F.struct("attempt", "seed", "entity", "role")).alias("winner")
        )
        earliest = F.min_by("surrogate", "winner.attempt").alias("surrogate")
        assigned.append(
            materialize(
                winners.groupBy("kind", "winner.entity", "winner.role").agg(earliest)
            )
        )
        reserved.append(assigned[-1].select(surrogate_key))
        pending = materialize(pending.join(assigned[-1], _ENTITY_KEY, "left_anti"))
        if not (pending_count := pending.count()):
            return union_all(assigned)
        _log.info("%d entities have no free surrogate yet", pending_count)
    raise RuntimeError(
        "the corpus holds more entities of one kind than there are values left for them"
    )


def _with_person_names(docs: DataFrame, given_names: DataFrame | None) -> DataFrame:
    """Return (doc_id, row_hash, text, people) for texts that contain at least one entity."""
    texts = select_keyed_texts(docs)
    text = F.col("text")
    if given_names is None:
        return texts.filter(has_entities(text)).withColumn(
            "people", extract_person_names(text)
        )
    matches = find_people_by_given_name(docs, given_names).toDF(
        "listed_id", "listed_hash", "listed"
    )
    matches, size = materialize_with_metric(
        matches, _estimate_narrow_row_count(F.col("listed").cast("string"))
    )
    join_condition = F.expr("doc_id <=> listed_id AND row_hash = listed_hash")
    joined = texts.join(broadcast_if_small(matches, size), join_condition, "left")
    known_people = F.col("listed")
    people = F.array_union(
        extract_person_names(text), F.coalesce(known_people, F.array())
    )
    return joined.filter(known_people.isNotNull() | has_entities(text)).select(
        *texts.columns, people.alias("people")
    )


def _estimate_narrow_row_count(value: Column) -> Column:
    """Return an aggregate that estimates the size of a column as an equivalent number of narrow rows."""
    return F.zeroifnull(F.sum(1 + F.floor(F.octet_length(value) / _NARROW_ROW_BYTES)))


def _extract_mentions(docs: DataFrame) -> DataFrame:
    """Return one row per match, with its index (`place`), the preceding `gap` length, and its entity, if any."""
    text, match = F.col("text"), F.col("match")
    pattern = build_mention_pattern(F.col("people.word"))
    matches = F.zip_with(
        F.regexp_extract_all(text, pattern, 0),
        F.split(text, pattern),
        lambda mention, gap: F.struct(
            mention.alias("match"),
            F.length(gap).alias("gap"),
            resolve_name_role(mention, gap, F.col("people")).alias("role"),
        ),
    )
    rows = docs.select(*ROW_KEY, F.posexplode(matches)).select(
        *ROW_KEY, F.col("pos").alias("place"), "col.*"
    )
    return (
        rows.filter(match.isNotNull())
        .distinct()
        .withColumns(
            {
                "kind": classify_mention(match),
                "label": F.regexp_extract(match, f"^{SECRET_LABEL}", 0),
            }
        )
        .withColumn("written", F.substr(match, F.length("label") + 1))
        .withColumn("entity", canonicalize_entity(F.col("kind"), F.col("written")))
        .drop("match")
    )


def _collect_edits_by_document(mentions: DataFrame) -> DataFrame:
    """Return (doc_id, row_hash, edits, names): the ordered replacements with their spans, and the names to match."""
    surrogate, kind, original = map(F.col, ("surrogate", "kind", "written"))
    replacement = F.when(kind.isNull(), original).otherwise(
        match_mention_format(surrogate, kind, original)
    )
    rewritten = mentions.withColumn("new", replacement)
    stop = F.sum(F.expr("gap + length(label) + length(new)")).over(
        Window.partitionBy(*ROW_KEY).orderBy("place")
    )
    edit = F.expr(
        "struct(place, label || new AS match, struct(kind, stop - length(new) AS start, stop) AS span)"
    )
    edits = F.sort_array(F.collect_list(edit)).alias("edits")
    names = F.expr("collect_set(written) FILTER (WHERE role != '') AS names")
    return rewritten.withColumn("stop", stop).groupBy(*ROW_KEY).agg(edits, names)

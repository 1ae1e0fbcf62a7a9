"""Detect training documents that contain benchmark test items.

Spark builds a BM25 index of the items. Each passage of each document queries the index with all of its words,
retrieving every item that meets its score threshold (see `wand`). Multi-passage documents are also queried as a
whole, since fragments of an item may be far apart. A candidate is a match only if the document contains its words
in order: half of them, the entire question, or one long contiguous span. The documents are never shuffled.

Each item's threshold is the minimum score such an overlap can have, so retrieval has no false negatives.
A match's score is that of the best passage that retrieved it, falling back to the whole document,
normalized by the item's score against itself.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cache
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duecard.llm.arrays import (
    iter_bounded_slices,
    sizes_to_offsets,
    list_array,
    parent_indices,
    concat_ranges,
    find_run_offsets,
    splitmix64,
)
from duecard.llm.frames import (
    ROW_KEY,
    broadcast_if_small,
    apply_arrow_udf,
    join_on_row_key,
    select_keyed_texts,
    share,
    sanitize_text,
)
from duecard.llm.wand import BlockMaxIndex
from duecard.llm.words import TokenizedTexts, hash_ngrams, tokenize
from duecard.operators.keyed import skew_join, union_all
from duecard.operators.ordered import (
    POSITION,
    slice_by_order,
    with_running_aggregates,
    total,
)
from duecard.sources.scratch import materialize

# Standard BM25 parameters: term frequency saturation and length normalization.
_K1, _B = 1.2, 0.75

# Batch size, in n-grams, for checking candidate items against their documents.
_MAX_NGRAMS = 1 << 20

_MATCHES_DDL = "array<struct<item: bigint, score: double, question_overlap: double, answer_overlap: double>>"
_MATCH_ARROW_TYPE = pa.struct(
    {"item": pa.int64()}
    | dict.fromkeys(["score", "question_overlap", "answer_overlap"], "f8")
)


@dataclass(frozen=True)
class ContaminationConfig:
    """Match thresholds and the shard size that limits how much of the benchmark is held in memory."""

    # Passages start every `stride` words and span twice that. Longer items are indexed in chunks
    # of this length, so each chunk fits in a single passage regardless of its offset.
    stride: int = 64
    # An item word overlaps if it is part of an n-gram of this size that also occurs in the document.
    ngram: int = 5
    # Minimum fraction and number of item words that must overlap. The number is capped at the item's length.
    min_overlap: float = 0.5
    min_words: int = 8
    # This many consecutive item words count as a match regardless of the item's length.
    min_run: int = 50
    # The benchmark is broadcast in shards of this many words, plus one item. Each costs a scan of the corpus.
    shard_words: int = 1_000_000

    def words_needed(self, length: int) -> int:
        """Return the number of overlapping words, at any positions, needed to match an item of `length` words."""
        return max(ceil(self.min_overlap * length), min(self.min_words, length), 1)

    def is_telling(self, question: np.ndarray) -> bool:
        """Return whether a question is long enough to match without its answer. Very short ones occur by chance."""
        return len(question) >= max(self.min_words, 1)


def split_questions_and_answers(items: DataFrame) -> DataFrame:
    """Split each item's `text` column and return (item_id, question, answer).

    The question ends at the last question mark followed by words. If there is none, the item is treated as
    a completion task whose last sentence is the answer. A single sentence has an empty answer.
    """
    text = sanitize_text()
    question_prefix, completion_prefix = (
        F.regexp_extract(text, rf"(?s)^.*[{terminators}](?=\s++[\p{{L}}\p{{N}}])", 0)
        for terminators in ("?", ".!:")
    )
    question = F.coalesce(
        F.nullif(question_prefix, F.lit("")),
        F.nullif(completion_prefix, F.lit("")),
        text,
    )
    return items.select(
        "item_id",
        question.alias("question"),
        F.substr(text, F.length(question) + 1).alias("answer"),
    )


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return (doc_id, row_hash, item_id, score, question_overlap, answer_overlap) for each item found in a document.

    `items` has the columns item_id, question and answer. Matching ignores case and punctuation. A null
    text, question or answer is treated as empty, and an empty part has a null overlap. Items without words
    never match. Ids may be null or duplicated, and rows that are identical in all columns are
    deduplicated. If either input is empty, so is the result. Texts are never truncated, and a text's
    n-grams are hashed once regardless of how many items it contains.
    """
    indexed_items = _index_and_shard_items(items, config.shard_words)
    postings = materialize(_build_postings(indexed_items, config.stride))
    texts = select_keyed_texts(docs)
    match_dfs = [
        texts.select(*ROW_KEY, F.inline(F.lit(None).cast(_MATCHES_DDL))).limit(0)
    ]
    for (shard,) in indexed_items.select("shard").distinct().collect():
        shard_tables = (
            df.filter(F.col("shard") == shard).drop("item_id").toArrow()
            for df in (indexed_items, postings)
        )
        searcher = share(docs.sparkSession, _ShardSearcher(*shard_tables, config))
        matches = apply_arrow_udf(
            F.col("text"),
            _MATCHES_DDL,
            lambda batch, searcher=searcher: searcher.value.matches(batch),
        )
        match_dfs.append(materialize(texts.select(*ROW_KEY, F.inline(matches))))
        searcher.destroy()
    matches_df = (
        union_all(match_dfs)
        .dropDuplicates([*ROW_KEY, "item"])
        .join(indexed_items.select("item", "item_id"), "item")
    )
    return matches_df.select(
        *ROW_KEY, "item_id", "score", "question_overlap", "answer_overlap"
    )


def mark_contaminated(
    docs: DataFrame,
    items: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Add or replace the `contaminated` flag and `leaks`, the row's `find_contamination` matches sorted by item."""
    matches_df = materialize(find_contamination(docs, items, config))
    match_struct = F.struct(
        *(name for name in matches_df.columns if name not in ROW_KEY)
    )
    matches_by_row = matches_df.groupBy(*ROW_KEY).agg(
        F.sort_array(F.collect_list(match_struct)).alias("leaks")
    )
    joined_df, lookup_col = join_on_row_key(
        docs, broadcast_if_small(matches_by_row, matches_df.count())
    )
    row_matches = F.col(lookup_col)["leaks"]
    return joined_df.withColumns(
        {
            "contaminated": row_matches.isNotNull(),
            "leaks": F.coalesce(row_matches, F.array()),
        }
    ).drop(lookup_col)


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return the rows that have no `find_contamination` match, with their columns unchanged."""
    contaminated_keys = materialize(
        find_contamination(docs, items, config).select(*ROW_KEY)
    )
    return join_on_row_key(
        docs,
        broadcast_if_small(contaminated_keys, contaminated_keys.count()),
        "left_anti",
    )[0]


def _index_and_shard_items(items: DataFrame, shard_words: int) -> DataFrame:
    """Return (item, shard, item_id, question, answer) for each distinct non-empty item, with its words hashed."""
    hashed_parts = (
        apply_arrow_udf(sanitize_text(part), "array<bigint>", _hash_words).alias(part)
        for part in ("question", "answer")
    )
    distinct_items = (
        items.select("item_id", "question", "answer")
        .distinct()
        .select("item_id", *hashed_parts)
    )
    word_count = F.size("question") + F.size("answer")
    items_with_offsets = with_running_aggregates(
        slice_by_order(distinct_items, "item_id", F.xxhash64("question", "answer")),
        [],
        before=total(word_count),
    )
    columns = (
        f"{POSITION} AS item",
        f"before div {shard_words} AS shard",
        "item_id",
        "question",
        "answer",
    )
    return materialize(items_with_offsets.filter(word_count > 0).selectExpr(*columns))


def _hash_words(texts: pa.Array) -> pa.Array:
    words = tokenize(texts)
    return list_array(words.hashes.view(np.int64), words.bounds)


def _build_postings(items: DataFrame, stride: int) -> DataFrame:
    """Build BM25 postings (shard, item, part, term, impact), with impacts normalized to sum to 1 per item chunk."""
    entries = (
        items.selectExpr("shard", "item", "concat(question, answer) AS words")
        .selectExpr("*", f"explode(sequence(0, size(words) - 1, {stride})) AS part")
        .withColumn(
            "words",
            F.expr(
                f"slice(words, 1 + greatest(least(part, size(words) - {stride}), 0), {stride})"
            ),
        )
    )
    entry_count, mean_length = entries.selectExpr(
        "count(*)", "coalesce(avg(size(words)), 1)"
    ).first()
    terms = entries.selectExpr(
        "shard", "item", "part", "size(words) AS length", "explode(words) AS term"
    )
    terms = terms.groupBy(terms.columns).agg(F.count("*").alias("repeats"))
    doc_frequencies = terms.groupBy("term").agg(F.count("*").alias("holders"))
    idf = f"ln(1 + ({entry_count} - holders + 0.5D) / (holders + 0.5D))"
    weight = F.expr(
        f"{idf} * repeats / (repeats + {_K1}D * ({1 - _B}D + {_B}D * length / {mean_length}D))"
    )
    impact = weight / F.sum(weight).over(Window.partitionBy("item", "part"))
    return skew_join(terms, doc_frequencies, "term", "inner").select(
        "shard", "item", "part", "term", impact.alias("impact")
    )


class _ShardSearcher:
    """Searches one benchmark shard using its index and tokenized items."""

    def __init__(
        self, items: pa.Table, postings: pa.Table, config: ContaminationConfig
    ):
        postings = postings.sort_by(
            [(name, "ascending") for name in ("item", "part", "term")]
        )
        item, part, term, impact = (
            postings[name].to_numpy() for name in ("item", "part", "term", "impact")
        )
        entry_offsets = find_run_offsets(item, part)
        items = items.sort_by("item")
        self._settings = config
        self._entries = entry_offsets
        self._terms = term
        self._impacts = impact
        self._items = items["item"].to_numpy()
        self._item_of_entry = np.searchsorted(self._items, item[entry_offsets[:-1]])
        self._first_entries = find_run_offsets(self._item_of_entry)
        self._parts = [items[name].combine_chunks() for name in ("question", "answer")]
        self._run_size = min(config.ngram, config.min_run)
        item_ngrams = [*map(self._needed_runs, range(len(self._items)))]
        self._runs = TokenizedTexts(
            np.concatenate(item_ngrams), sizes_to_offsets([*map(len, item_ngrams)])
        )
        # Divide impacts by their entry's minimum score so that all entries share a retrieval threshold of 1.
        self._least_scores = np.array(
            [*map(self._least_score, range(len(entry_offsets) - 1))]
        )
        entry_indices = parent_indices(np.diff(entry_offsets))
        self._index = BlockMaxIndex(
            term, entry_indices, impact / self._least_scores[entry_indices]
        )

    def matches(self, batch: pa.Array) -> pa.Array:
        words = tokenize(batch)
        candidates = self._retrieve(words)
        passes_prefilter = self._share_a_run(words, *candidates[:2])
        texts, items, scores = (column[passes_prefilter] for column in candidates)
        matches: list[list[tuple]] = [[] for _ in range(len(batch))]
        for start, stop in pairwise(find_run_offsets(texts)):
            text_index = texts[start]
            word_hashes = words.hashes[
                words.bounds[text_index] : words.bounds[text_index + 1]
            ]
            get_sorted_ngrams = cache(
                lambda size, word_hashes=word_hashes: np.sort(
                    hash_ngrams(word_hashes, size)
                )
            )
            for item, score in zip(items[start:stop], scores[start:stop]):
                if overlaps := self._verify(item, get_sorted_ngrams):
                    matches[text_index].append(
                        (self._items[item], min(round(score, 9), 1), *overlaps)
                    )
        return pa.array(matches, pa.list_(_MATCH_ARROW_TYPE))

    def _words_of(self, item: int) -> list[np.ndarray]:
        return [part[item].values.to_numpy().view(np.uint64) for part in self._parts]

    def _needed_runs(self, item: int) -> np.ndarray:
        """Return the item's n-grams, one of which any match must contain. Empty if shorter parts could match alone."""
        config = self._settings
        parts = self._words_of(item)
        item_words = np.concatenate(parts)
        short_part_word_count = sum(
            len(part) for part in parts if len(part) < self._run_size
        )
        can_match_without_ngram = short_part_word_count >= min(
            config.words_needed(len(item_words)), max(config.min_words, 1)
        )
        return hash_ngrams(
            item_words[:0] if can_match_without_ngram else item_words, self._run_size
        )

    def _least_score(self, entry: int) -> float:
        """Return the entry's score threshold. Every match of an item meets the threshold of at least one of its entries."""
        config = self._settings
        item = self._item_of_entry[entry]
        (question, answer), (start_entry, stop_entry) = (
            self._words_of(item),
            self._first_entries[item : item + 2],
        )
        item_words = np.concatenate([question, answer]).view(np.int64)
        entry_words = item_words[: (entry - start_entry + 1) * config.stride][
            -config.stride :
        ]
        # Split each term's impact across its occurrences, so no subset of words sums to more than its actual score.
        _, term_indices, term_counts = np.unique(
            entry_words, return_inverse=True, return_counts=True
        )
        word_impacts = (
            self._impacts[self._entries[entry] : self._entries[entry + 1]] / term_counts
        )[term_indices]

        # Some entry gets at least an even share of scattered words. For a span, some entry holds half or is fully covered.
        lower_bounds = [
            np.sort(word_impacts)[
                : -(-config.words_needed(len(item_words)) // (stop_entry - start_entry))
            ].sum()
        ]
        if len(item_words) >= config.min_run:
            lower_bounds.append(
                np.convolve(
                    word_impacts,
                    np.ones(min(-(-config.min_run // 2), len(word_impacts))),
                    "valid",
                ).min()
            )
        if entry == start_entry and config.is_telling(question):
            lower_bounds.append(word_impacts[: len(question)].sum())
        return min(lower_bounds)

    def _retrieve(
        self, words: TokenizedTexts
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the (texts, items, scores) of all candidate pairs, sorted by text and item."""
        lengths = np.diff(words.bounds)
        posting_lists = self._index.lists_of(words.hashes.view(np.int64))
        passage_counts = np.maximum(-(-lengths // self._settings.stride) - 1, 1)
        # Each text has one query per passage, then one for the full text. A word is in two passages, or one at either end.
        query_offsets = sizes_to_offsets(passage_counts + 1)
        indexed_positions = np.flatnonzero(posting_lists >= 0)
        text_indices = parent_indices(lengths)[indexed_positions]
        stride_indices = (
            indexed_positions - words.bounds[text_indices]
        ) // self._settings.stride
        num_passages = passage_counts[text_indices]
        local_query_indices = [
            np.maximum(stride_indices - 1, 0),
            np.minimum(stride_indices, num_passages - 1),
            np.where(num_passages > 1, num_passages, 0),
        ]
        hits = self._index.search(
            (query_offsets[text_indices] + local_query_indices).ravel(),
            np.tile(posting_lists[indexed_positions], len(local_query_indices)),
            1,
        )

        texts = query_offsets.searchsorted(hits.queries, "right") - 1
        items = self._item_of_entry[hits.entries]
        scores = hits.scores * self._least_scores[hits.entries]
        is_passage = hits.queries + 1 < query_offsets[texts + 1]
        order = np.lexsort((scores, is_passage, items, texts))
        best_hits = order[find_run_offsets(texts[order], items[order])[1:] - 1]
        return texts[best_hits], items[best_hits], scores[best_hits]

    def _share_a_run(
        self, words: TokenizedTexts, texts: np.ndarray, items: np.ndarray
    ) -> np.ndarray:
        """Prefilter candidate pairs in bulk: the text must contain one of the item's required n-grams, if there are any."""
        ngram_counts = np.diff(self._runs.bounds)[items]
        salts = splitmix64(np.arange(len(words.bounds), dtype=np.uint64))
        ngrams = hash_ngrams(words.hashes, self._run_size)
        passes_prefilter = ngram_counts == 0
        text_ngram_keys = pa.array(
            ngrams + salts[parent_indices(np.diff(words.bounds))[: len(ngrams)]]
        )
        for batch in iter_bounded_slices(ngram_counts, max(_MAX_NGRAMS, len(ngrams))):
            pair_indices = batch.start + parent_indices(ngram_counts[batch])
            item_ngram_keys = (
                self._runs.hashes[
                    concat_ranges(self._runs.bounds[items[batch]], ngram_counts[batch])
                ]
                + salts[texts[pair_indices]]
            )
            passes_prefilter[
                pair_indices[
                    pc.is_in(item_ngram_keys, text_ngram_keys).to_numpy(
                        zero_copy_only=False
                    )
                ]
            ] = True
        return passes_prefilter

    def _verify(
        self, item: int, get_sorted_ngrams: Callable[[int], np.ndarray]
    ) -> list[float | None] | None:
        """Return the question and answer overlap fractions if the text matches the item, otherwise None."""
        config = self._settings
        parts = self._words_of(item)
        covered_counts = [
            _count_covered_words(part, get_sorted_ngrams, config.ngram)
            for part in parts
        ]
        item_words = np.concatenate(parts)
        is_match = (
            sum(covered_counts) >= config.words_needed(len(item_words))
            or (covered_counts[0] == len(parts[0]) and config.is_telling(parts[0]))
            or (
                len(item_words) >= config.min_run
                and _count_covered_words(item_words, get_sorted_ngrams, config.min_run)
                > 0
            )
        )
        return (
            [
                count / len(part) if len(part) else None
                for count, part in zip(covered_counts, parts)
            ]
            if is_match
            else None
        )


def _isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    return (
        sorted_values.take(np.searchsorted(sorted_values, values), mode="clip")
        == values
    )


def _count_covered_words(
    part: np.ndarray, get_sorted_ngrams: Callable[[int], np.ndarray], size: int
) -> int:
    """Count the words of `part` covered by n-grams shared with the text. The n-gram `size` is capped at `len(part)`."""
    size = min(size, len(part))
    if not size or not len(get_sorted_ngrams(size)):
        return 0
    return np.count_nonzero(
        np.convolve(
            _isin_sorted(hash_ngrams(part, size), get_sorted_ngrams(size)),
            np.ones(size),
        )
    )

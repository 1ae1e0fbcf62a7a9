"""Tests that WAND matches exhaustive scoring and that only documents containing a benchmark item are flagged."""

from random import Random

import numpy as np
import pytest

from duecard.llm.contamination import (
    ContaminationConfig,
    find_contamination,
    mark_contaminated,
    split_questions_and_answers,
)
from duecard.llm.queries import benchmark_leaks
from duecard.llm.wand import BlockMaxIndex
from tests.llm.support import (
    collect_by_doc_id,
    numbered,
    generate_text,
    shingle_weights,
)
from tests.support.tables import records, collect_tuples

ITEMS_SCHEMA = "item_id string, question string, answer string"


@pytest.mark.parametrize(
    "block_size, threshold", [(1, 0.5), (8, 0.2), (8, 0.9), (500, 0.6)]
)
def test_wand_matches_exhaustive_scoring(monkeypatch, block_size, threshold):
    monkeypatch.setattr("duecard.llm.wand._MAX_CURSORS", 3_000)
    rng = np.random.default_rng(block_size)
    term_probs = 0.9 / np.arange(1, 201) ** 0.6
    impacts = rng.random((150, 200)) * 0.2 * (rng.random((150, 200)) < term_probs)
    query_mask = rng.random((60, 200)) < term_probs * (np.arange(60) % 3)[:, None]
    (entries, terms), (queries, query_terms) = np.nonzero(impacts), np.nonzero(
        query_mask & impacts.any(axis=0)
    )
    index = BlockMaxIndex(terms * -7, entries, impacts[entries, terms], block_size)

    hits = list(
        zip(
            *index.search(
                np.tile(queries, 2),
                np.tile(index.lists_of(query_terms * -7), 2),
                threshold,
            )
        )
    )

    scores = query_mask @ impacts.T
    assert hits and sorted(hit[:2] for hit in hits) == list(
        zip(*np.nonzero(scores >= threshold))
    )
    assert all(
        score == pytest.approx(scores[query, entry]) for query, entry, score in hits
    )


@pytest.mark.parametrize("shard_words", [1_000_000, 300])
def test_detects_items_at_any_offset_and_ignores_near_misses(spark, shard_words):
    question = generate_text(1, 45)
    answer = generate_text(2, 15)
    long_question = generate_text(3, 400)
    items = [
        ("main", question, answer),
        ("long", long_question, None),
        ("tiny", "Two plus two?", "4"),
        ("void", None, "?"),
    ]
    items += [
        items[0],
        *(
            (f"other {n}", generate_text(n, 20), generate_text(-n, 3))
            for n in range(10, 30)
        ),
    ]
    cases = [
        *(
            (
                f"{generate_text(100, pos)} {question} {answer} {generate_text(101, 200 - pos)}",
                ("main", 1, 1),
            )
            for pos in range(0, 201, 8)
        ),
        (f"Q: {question.upper().replace(' ', ', ')}\nA: {answer}!", ("main", 1, 1)),
        (f"{generate_text(102, 150_000)} {question}", ("main", 1, 0)),
        (
            f"{generate_text(1, 20)} changed {question.split(' ', 21)[21]} {answer}",
            ("main", 44 / 45, 1),
        ),
        (f"{generate_text(103, 77)} {long_question}", ("long", 1, None)),
        ("So two plus two = 4.", ("tiny", 1, 1)),
        ("So two plus two = 5.", None),
        (" ".join(sorted(f"{question} {answer}".split())), None),
        (generate_text(3, 100), ("long", 0.25, None)),
        (generate_text(3, 49), None),
        *(
            (clean_text, None)
            for clean_text in (answer, generate_text(104, 500), "", None)
        ),
    ]
    docs_df = numbered(spark, [text for text, _ in cases])
    config = ContaminationConfig(shard_words=shard_words)

    leaks_df = find_contamination(
        docs_df, spark.createDataFrame(items, ITEMS_SCHEMA), config
    ).drop("row_hash")

    assert sorted(collect_tuples(leaks_df.drop("score"))) == [
        (n, *leak) for n, (_, leak) in enumerate(cases) if leak
    ]
    assert collect_by_doc_id(leaks_df)[0]["score"] == 1


def find_contaminated_docs(spark, texts, items):
    leaks_df = find_contamination(
        numbered(spark, texts), spark.createDataFrame(items, ITEMS_SCHEMA)
    )
    return sorted(collect_tuples(leaks_df.select("doc_id", "item_id")))


def test_flags_full_question_or_long_span_regardless_of_answer_length(spark):
    question = generate_text(1, 12)
    answer = generate_text(2, 288)
    words = f"{question} {answer}".split()
    spans = [
        [
            f"{generate_text(3, pos)} {' '.join(words[pos : pos + size])}"
            for pos in range(251)
        ]
        for size in (50, 49)
    ]
    contaminated = [f"{generate_text(4, 60)} {question}", *spans[0]]
    clean = [generate_text(1, 11), *spans[1][1:]]

    actual = find_contaminated_docs(
        spark, contaminated + clean, [("essay", question, answer)]
    )

    assert actual == [(n, "essay") for n in range(len(contaminated))]


def test_detects_half_coverage_with_common_or_scattered_words(spark):
    common_words = generate_text(1, 20).split()
    items = [("main", f"{' '.join(common_words)} {generate_text(2, 20)}", None)]
    items += [
        (f"other {n}", " ".join(reversed(common_words)), generate_text(n, 20))
        for n in range(10, 40)
    ]
    scattered = f" {generate_text(3, 300)} ".join(
        " ".join(common_words[pos : pos + 5]) for pos in range(0, 20, 5)
    )

    assert find_contaminated_docs(
        spark, [generate_text(1, 20), scattered, generate_text(1, 19)], items
    ) == [(0, "main"), (1, "main")]


def match_contamination_rules(text, question, answer):
    def count_covered(words, size):
        size = min(size, len(words))
        starts = (
            i
            for i in range(len(words) - size + 1)
            if f" {' '.join(words[i : i + size])} " in f" {text} "
        )
        return len({pos for start in starts for pos in range(start, start + size)})

    item_words = question + answer
    rules = {
        "half": count_covered(question, 5) + count_covered(answer, 5)
        >= max(len(item_words) / 2, min(8, len(item_words))),
        "question": count_covered(question, 5) == len(question) >= 8,
        "run": len(item_words) >= 50 and count_covered(item_words, 50) > 0,
    }
    return tuple(rule for rule, is_met in rules.items() if is_met)


def test_all_three_rules_match_brute_force_comparison(spark):
    rng = Random(8)
    vocabulary = sorted(set(generate_text(0, 300).split()))
    sizes = [
        (rng.choice([2, 7, 8, 20, 70]), rng.choice([0, 3, 30, 150])) for _ in range(30)
    ]
    items = [
        [rng.choices(vocabulary, k=size) for size in part_sizes] for part_sizes in sizes
    ]

    def generate_excerpts(item_words):
        for _ in range(rng.randint(1, 4)):
            start = rng.choice([0, rng.randrange(len(item_words))])
            yield from item_words[start : start + rng.choice([4, 5, 8, 20, 49, 50])]
            yield from rng.choices(vocabulary, k=rng.choice([0, 1, 150]))

    texts = [
        " ".join(generate_excerpts(sum(rng.choice(items), []))) for _ in range(300)
    ]
    actual = find_contaminated_docs(
        spark,
        texts,
        [(f"{key:02}", *map(" ".join, item)) for key, item in enumerate(items)],
    )

    matched_rules = {
        (n, f"{k:02}"): match_contamination_rules(text, *item)
        for n, text in enumerate(texts)
        for k, item in enumerate(items)
    }
    assert actual == [pair for pair, rules in matched_rules.items() if rules]
    assert {("half",), ("question",), ("run",)} < set(matched_rules.values())


def test_detects_every_item_in_full_benchmark_dump(spark):
    items = [
        (f"{seed:04}", generate_text(seed, 50), generate_text(-seed - 1, 10))
        for seed in range(0, 4_000, 2)
    ]
    dump = "\n".join(f"{question} {answer}" for _, question, answer in items)
    assert find_contaminated_docs(spark, [dump], items) == [
        (0, item_id) for item_id, _, _ in items
    ]


def test_empty_benchmark_flags_no_documents(spark):
    marked_df = mark_contaminated(
        numbered(spark, ["some text"]), spark.createDataFrame([], ITEMS_SCHEMA)
    )
    assert collect_tuples(marked_df) == [(0, "some text", False, [])]


def test_splits_item_after_question_or_before_last_sentence(spark):
    texts = ["Well. Who? Me. Really.", "One. Two.\nThree.", "Only one?", None]
    split_df = split_questions_and_answers(
        spark.createDataFrame(list(enumerate(texts)), "item_id int, text string")
    )
    expected = [
        ("Well. Who?", " Me. Really."),
        ("One. Two.", "\nThree."),
        ("Only one?", ""),
        ("", ""),
    ]
    assert collect_tuples(split_df.drop("item_id")) == expected


def test_sample_document_flags_match_brute_force_comparison(
    spark, sample_folder, sample_documents
):
    items = records(spark.read.parquet(f"{sample_folder}/benchmark.parquet"))
    items = {item["item_id"]: shingle_weights(item["text"]).keys() for item in items}

    rows = collect_by_doc_id(benchmark_leaks(spark, sample_folder))

    assert any(row["contaminated"] for row in rows.values())
    for doc in sample_documents:
        doc_shingles, row = shingle_weights(doc["text"]).keys(), rows[doc["doc_id"]]
        expected = [
            key
            for key, shingles in sorted(items.items())
            if len(shingles & doc_shingles) >= len(shingles) / 2
        ]
        assert ([leak["item_id"] for leak in row["leaks"]], row["contaminated"]) == (
            expected,
            bool(expected),
        )

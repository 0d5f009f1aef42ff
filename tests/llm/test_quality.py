import random
from collections import Counter

import numpy as np
import pandas as pd

from gridstar.llm.decision_lists import (
    Condition,
    Rule,
    build_first_match_expr,
    learn_rules,
)
from gridstar.llm.quality import FIXED_RULES, QualityRules
from gridstar.sources.literals import create_literal_df
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_prose, split_words
from tests.support import assert_same_rows, get_executed_plan, collect_sorted_rows

STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def reference_statistics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def labels(spark, rows):
    return create_literal_df(spark, rows, "doc_id long, quality int")


def test_statistics_match_reference(spark):
    rng = random.Random(1)
    fragments = [
        "a ",
        "a ",
        "A ",
        "b ",
        "é|",
        "\n",
        "\n",
        "\r\n",
        "\v",
        "<#> ",
        "\u00a0",
    ]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=doc_id % 60)))
        for doc_id in range(300)
    ]
    rows += [*EDGE_CASE_ROWS, (5000, generate_prose(1, 60_000))]
    stats_df = (
        QualityRules().judge(documents(spark, rows)).select("doc_id", *STATISTICS)
    )
    assert_same_rows(
        collect_sorted_rows(stats_df),
        [(doc_id, *reference_statistics(text)) for doc_id, text in rows],
    )


def test_fixed_rules_at_threshold_boundaries(spark):
    def make_text(num_repeated, num_unique):
        return "x " * num_repeated + " ".join(f"w{i}" for i in range(num_unique))

    docs_df = documents(
        spark,
        enumerate(
            [make_text(0, 49), make_text(0, 50), make_text(50, 50), make_text(51, 50)]
        ),
    )
    actual = collect_sorted_rows(
        QualityRules().judge(docs_df).select("doc_id", "rejected_by")
    )
    assert actual == [
        (0, "n_words < 50"),
        (1, None),
        (2, None),
        (3, "repeat_share > 0.5"),
    ]


def test_learned_rules_generalize_to_held_out_documents(spark):
    # Three synthetic text corruptions.
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", " | "),
        lambda text: text.replace(" ", "7431 "),
    ]
    rows = [
        (
            n,
            (
                corruptions[n % 3](generate_prose(n, 60 + n))
                if n % 4 == 0
                else generate_prose(n, 60 + n)
            ),
        )
        for n in range(400)
    ]
    docs_df = documents(spark, [*rows, rows[1], *EDGE_CASE_ROWS])
    labels_df = labels(
        spark,
        [
            *((n, int(n % 4 > 0)) for n in range(200)),
            (1, 0),
            (2, None),
            (None, 0),
            (7777, 0),
        ],
    )
    rules = QualityRules.fit(docs_df, labels_df, max_examples=150)
    filtered_df = rules.filter(docs_df)
    assert sorted(row.doc_id for row in filtered_df.collect()) == [
        1,
        *(n for n in range(400) if n % 4),
    ]
    assert (
        filtered_df.dtypes == docs_df.dtypes
        and get_executed_plan(filtered_df).count("ArrowEvalPython") == 1
    )
    assert (
        QualityRules.fit(
            docs_df.repartition(5), labels_df.repartition(3), max_examples=150
        )
        == rules
    )


def test_falls_back_to_fixed_rules_without_usable_labels(spark):
    docs_df = documents(
        spark, [(doc_id, generate_prose(doc_id, 80)) for doc_id in range(6)]
    )
    for rows in ([], [(doc_id, 1) for doc_id in range(6)]):
        assert QualityRules.fit(docs_df, labels(spark, rows)).rules == list(FIXED_RULES)
    assert (
        QualityRules.fit(docs_df.limit(0), labels(spark, [(1, 0)]))
        .judge(docs_df.limit(0))
        .isEmpty()
    )


def test_learn_rules_recovers_conjunctions_despite_label_noise():
    rng = np.random.default_rng(1)
    examples = pd.DataFrame(rng.random((6000, 4)), columns=list("abcd"))
    y_true = (examples.a > 0.7) & (examples.b < 0.4) | (examples.c > 0.9)
    rules = learn_rules(examples[:3000], (y_true ^ (rng.random(6000) < 0.03))[:3000])
    y_pred = np.any([rule.covers(examples) for rule in rules], axis=0)
    assert (y_pred == y_true)[3000:].mean() > 0.98
    assert sum(len(rule.conditions) for rule in rules) <= 8
    assert learn_rules(examples, pd.Series(rng.random(6000) < 0.1)) == []


def test_labels_row_with_first_matching_rule(spark):
    df = spark.range(4)
    rules = [
        Rule((Condition("id", ">", 1.5), Condition("id", "<", 2.5))),
        Rule((Condition("id", ">", 0.5),)),
    ]
    actual = [
        row[0]
        for row in df.select(build_first_match_expr(rules, {"id": df.id})).collect()
    ]
    assert actual == [None, "id > 0.5", "id > 1.5 and id < 2.5", "id > 0.5"]

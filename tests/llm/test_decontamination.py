import re
from itertools import groupby

import pyarrow.parquet as pq
import pytest

from hopline.llm import decontamination, queries
from tests.llm.made_up import documents, generate_random_text
from tests.support.compare import index_by_key, collect_sorted_tuples

QUESTION_TEMPLATE = "{0} walks {2} {4} to see {1}, and then {1} walks {3} {4} back with {0}. How far did they walk together?"
BENCHMARK_ITEMS = [
    QUESTION_TEMPLATE.format("Tom", "Mia", 3, "five", "km"),
    QUESTION_TEMPLATE.format("Ola", "Ben", 8, 9, "yards"),
    "Which gas do plants give off?",
    "2 3 5 7 11 13 17 19 23 29 31 37 41 43",
    "Why not?",
    "",
    None,
]

# Maps each text to the ids of the benchmark items it leaks and the number of placeholders with changed values.
CASES = {
    BENCHMARK_ITEMS[0]: ([0], 0),
    BENCHMARK_ITEMS[0].lower(): ([0], 0),
    BENCHMARK_ITEMS[0].upper().replace(" ", "\n  ").replace(",", ""): ([0], 0),
    QUESTION_TEMPLATE.format("Zoé", "McKay", "1,200.5", 7, "miles"): ([0], 5),
    BENCHMARK_ITEMS[0][:70]: ([0], 0),
    BENCHMARK_ITEMS[2]: ([2], 0),
    BENCHMARK_ITEMS[3]: ([3], 0),
    "Tom walks 3 km to see Mia, and then Eve walks 5 miles back with Abe. How far did they walk together?": (
        [],
        0,
    ),
    BENCHMARK_ITEMS[0].replace("walks", "drives").replace("far", "long"): ([], 0),
    BENCHMARK_ITEMS[0][:40]: ([], 0),
    "1 4 9 16 25 36 49 64 81 100 121 144 169 196": ([], 0),
    "Why not? Because.": ([], 0),
    BENCHMARK_ITEMS[1]: ([1], 0),
}


@pytest.mark.parametrize("block_windows", [25, 1_000_000])
def test_flags_substituted_items_only_if_substitutions_are_consistent(
    spark, dice, set_limit, block_windows
):
    set_limit(decontamination.MAX_BROADCAST_WINDOWS, block_windows)
    texts = [
        *CASES,
        *(
            f"{generate_random_text(dice, 30)} {text} {generate_random_text(dice, 30)}"
            for text in CASES
        ),
    ]
    flagged_df = decontamination.flag_leaks(
        documents(spark, texts), documents(spark, BENCHMARK_ITEMS, "item_id")
    )
    actual = index_by_key(
        flagged_df.select("doc.doc_id", "item_ids", "changed_slots"), "doc_id"
    )
    assert [
        (actual[i]["item_ids"], actual[i]["changed_slots"]) for i in range(len(texts))
    ] == [*CASES.values()] * 2


def test_flags_and_drops_exactly_the_documents_containing_an_item(
    spark, odd_folder, odd_rows, odd_docs, without_python
):
    items = pq.read_table(f"{odd_folder}/benchmark.parquet").to_pylist()
    leaked_ids = [
        [item["item_id"] for item in items if item["text"] in (row["text"] or "")]
        for row in odd_rows
    ]
    expected = [
        {"doc_id": row["doc_id"], "contaminated": bool(ids), "item_ids": ids}
        for row, ids in zip(odd_rows, leaked_ids)
    ]
    flagged_df = without_python(queries.benchmark_leaks(spark, odd_folder))
    assert any(leaked_ids) and collect_sorted_tuples(
        flagged_df, *expected[0]
    ) == collect_sorted_tuples(expected)

    clean_df = decontamination.drop_contaminated(
        odd_docs, spark.read.parquet(f"{odd_folder}/benchmark.parquet")
    )
    assert collect_sorted_tuples(clean_df) == collect_sorted_tuples(
        row for row, ids in zip(odd_rows, leaked_ids) if not ids
    )


def test_empty_benchmark_drops_no_documents(spark):
    assert (
        decontamination.drop_contaminated(
            documents(spark, BENCHMARK_ITEMS), documents(spark, [], "item_id")
        ).count()
        == 7
    )


def test_flags_placeholder_heavy_items_with_substituted_values(spark, dice):
    items = [
        "Tom runs 5 km in 20 minutes. Mia runs 8 km in 30 minutes. Who is faster?",
        "Ann has $12, Bob has $7 and Carl has $9. How many dollars do they have?",
        "What is the mean of 3 1 4 15 9 26 5 35 8 97 93 23 84 62?",
        "a coin was thrown many times and we want to know the odds of 1 1 1 1 1 1 1 1 1 1",
    ]
    squares = " ".join(str(n * n) for n in range(1, 15))
    cases = {
        "Ola runs 7 miles in 45 minutes. Ben runs 9 miles in 50 minutes. Who is faster?": [
            0
        ],
        "Eve has €30, Abe has €4 and Zoé has €15. How many euros do they have?": [1],
        f"What is the mean of {squares}?": [2],
        "3 1 4 15 9 26 5 35 8 97 93 23 84 62": [2],
        "a coin was thrown many times and we want to know the odds of 1 1 1 1 2 3 4 5 6 7": [
            3
        ],
        "Ola runs 7 miles in 45 minutes. Ola runs 9 kg in 50 days. Who is faster?": [],
        "Ola buys 7 kg in 45 minutes. Ben buys 9 kg in 50 minutes. Who is richer?": [],
        f"a table of {squares}": [],
    }
    texts = [
        *cases,
        *(
            f"{generate_random_text(dice, 30)} {text} {generate_random_text(dice, 30)}"
            for text in cases
        ),
    ]
    flagged_df = decontamination.flag_leaks(
        documents(spark, texts), documents(spark, items, "item_id")
    )
    actual = index_by_key(flagged_df.select("doc.doc_id", "item_ids"), "doc_id")
    assert [actual[i]["item_ids"] for i in range(len(texts))] == [*cases.values()] * 2


def test_flags_short_cjk_and_title_case_items_without_treating_first_words_as_names(
    spark,
):
    title_template = "A Farmer Plants {} Rows Of Corn And {} Rows Of Beans Then Counts All His Plants"
    cjk_template = "小明有{}个苹果，小红给了他{}个，现在他一共有多少个苹果？"
    items = [
        cjk_template.format(3, 5),
        "Who wrote Moby Dick?",
        title_template.format(4, 9)[2:],
        "What is the capital of France?",
    ]
    items += ["Why not?", cjk_template.format(6, 2)]
    cases = {
        f"题目：{items[0]}请回答。": [0],
        cjk_template.format(12, 7): [0],
        items[5]: [5],
        "I asked her who wrote Moby Dick, and she knew": [1],
        "Who wrote Oliver Twist?": [],
        title_template.format(11, 3): [2],
        title_template.format(11, 3).lower(): [2],
        "Ten Sailors Wash 4 Decks Of Oak And 9 Decks Of Pine Then Count All Their Wash": [],
        "We all know that Rome is the capital of Italy and more": [],
        "What is the capital of Spain?": [3],
        "Why not?": [4],
    }
    benchmark_df = documents(spark, items, "item_id")
    flagged_df = decontamination.flag_leaks(documents(spark, cases), benchmark_df)
    assert [
        ids
        for _, ids in collect_sorted_tuples(flagged_df.select("doc.doc_id", "item_ids"))
    ] == list(cases.values())
    item_question_ids = collect_sorted_tuples(
        decontamination.build_item_templates(benchmark_df), "item_id", "question_id"
    )
    assert item_question_ids == list(enumerate([0, 1, 2, 3, 4, 0]))


def test_numeric_document_does_not_match_items_with_different_numbers(spark, dice):
    def random_numbers(count: int) -> str:
        return " ".join(str(dice.randrange(1000)) for _ in range(count))

    items_df = documents(
        spark,
        [f"{generate_random_text(dice, 6)} {random_numbers(12)}" for _ in range(200)],
        "item_id",
    )
    templates_df = decontamination.build_item_templates(items_df)
    docs_df = documents(spark, [random_numbers(5_000)])
    assert (
        decontamination.find_window_matches(
            docs_df, templates_df, decontamination.MatchConfig()
        ).count()
        == 0
    )


PLACEHOLDER_VALUES = {
    "number": [str(number) for number in range(100)],
    "unit": ["km", "kg", "hours", "euros", "litres", "miles"],
    "name": ["Ann", "Bob", "Cyd", "Dov", "Eve", "Fay", "Gus", "Hal"],
}


def kind_of(token: str) -> str:
    return next(
        (kind for kind, values in PLACEHOLDER_VALUES.items() if token in values), token
    )


def brute_force_is_contaminated(doc_tokens: list[str], item_tokens: list[str]) -> bool:
    """Return whether a document leaks an item by trying every offset. The item must be at least one window long."""
    covered = set()
    for offset, normalize in (
        (offset, normalize)
        for offset in range(-len(item_tokens), len(doc_tokens))
        for normalize in (kind_of, str)
    ):
        aligned = [
            (pos, token, doc_tokens[pos + offset])
            for pos, token in enumerate(item_tokens)
            if 0 <= pos + offset < len(doc_tokens)
        ]
        runs = (
            list(run)
            for is_match, run in groupby(
                aligned, lambda pair: normalize(pair[1]) == normalize(pair[2])
            )
            if is_match
        )
        matched = [pair for run in runs if len(run) >= 8 for pair in run]
        placeholders = [(old, new) for _, old, new in matched if kind_of(old) != old]
        names = {(old, new) for old, new in placeholders if kind_of(old) == "name"}
        n_conflicts = (
            len(set(placeholders))
            - len(dict(placeholders))
            + len(names)
            - len({new for _, new in names})
        )
        has_enough_literals = len(matched) - len(placeholders) >= min(
            4, sum(kind_of(token) == token for token in item_tokens)
        )
        if n_conflicts <= 0.15 * len(placeholders) and (
            has_enough_literals or all(old == new for old, new in placeholders)
        ):
            covered.update(pos for pos, _, _ in matched)
    return len(covered) >= min(13, 0.8 * len(item_tokens))


def test_random_rewrites_match_brute_force_and_all_consistent_rewrites_are_flagged(
    spark, dice
):
    def random_token() -> str:
        return dice.choice(
            dice.choice(
                [
                    *PLACEHOLDER_VALUES.values(),
                    *[re.findall("..", "babebibobudadedi")] * 4,
                ]
            )
        )

    def substitute_values(item: list[str]) -> list[str]:
        substitutions = {
            old: new
            for values in PLACEHOLDER_VALUES.values()
            for old, new in zip(values, dice.sample(values, len(values)))
        }
        return [substitutions.get(old, old) for old in item]

    items = [[random_token() for _ in range(dice.randint(9, 30))] for _ in range(12)]
    rewrites = [substitute_values(item) for item in items * 3]
    corrupted = [
        [random_token() if dice.random() < 0.08 else old for old in text][
            dice.randrange(6) :
        ]
        for text in rewrites + items
    ]
    texts = [[random_token(), *text, random_token()] for text in rewrites + corrupted]
    input_dfs = documents(spark, map(" ".join, texts)), documents(
        spark, map(" ".join, items), "item_id"
    )
    actual = set(
        collect_sorted_tuples(
            decontamination.find_leaks(*input_dfs).select("doc.doc_id", "item_id")
        )
    )
    expected = (
        (doc_id, item_id)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if brute_force_is_contaminated(text, item)
    )
    assert actual == set(expected) and len(rewrites) < len(actual) < len(texts)
    assert all(
        (doc_id, doc_id % len(items)) in actual for doc_id in range(len(rewrites))
    )

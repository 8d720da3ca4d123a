"""All addresses and numbers in these tests are synthetic."""

import hashlib
import math
import re
from collections import Counter

import pytest

from hopline.llm import queries, sanitisation, skew
from hopline.llm.identifiers import PII_PATTERNS, build_name_pattern
from hopline.llm.sanitisation import RedactionPolicy, find_pii_spans, sanitise
from tests.llm import brute_force
from tests.llm.made_up import documents
from tests.support.compare import index_by_key, collect_rows, collect_sorted_tuples

TEXT_FRAGMENTS = [
    *"0011459..--  @@+()_aB🚏\n",
    "255",
    "256",
    "1.2.3.4",
    "4111 1111 1111 1111",
    "+1 (555) 010-0199",
    "a@b.c",
]


def test_pii_spans_match_reference_and_handle_very_long_tokens(spark, dice):
    texts = [
        "".join(dice.choices(TEXT_FRAGMENTS, k=dice.randrange(40))) for _ in range(1500)
    ]
    texts += [
        "a@b.c_d@e.f",
        "0001.2.3.00000000000000000000255",
        "1.2.3.4@5.6.7.8",
        "999.1.2.3.4",
        "000000000000",
    ]
    long_cases = {
        "1" * 200_000 + " a@b.c": [("email", 200_001, 200_006)],
        "a@b" + ".c" * 100_000: [("email", 0, 200_003)],
    }
    rows_by_id = index_by_key(
        find_pii_spans(documents(spark, [*texts, *long_cases])), "doc_id"
    )
    for doc_id, expected in enumerate(
        [*map(brute_force.identifiers, texts), *long_cases.values()]
    ):
        spans = [
            (span["kind"], span["start"], span["end"])
            for span in rows_by_id[doc_id]["spans"]
        ]
        assert [span for span in spans if span[0] in brute_force.PATTERNS] == expected


def test_pii_counts_and_digests_match_reference(
    spark, odd_folder, odd_rows, without_python
):
    expected = []
    for row in odd_rows:
        spans = brute_force.identifiers(row["text"])
        kind_counts, serialised_spans = Counter(kind for kind, _, _ in spans), ",".join(
            ":".join(map(str, span)) for span in spans
        )
        counts = {f"n_{kind}": kind_counts[kind] for kind in brute_force.PATTERNS}
        digest = hashlib.sha256(serialised_spans.encode()).hexdigest()
        expected.append(
            {
                "doc_id": row["doc_id"],
                **counts,
                "base_sha256": digest,
                "spans": bool(spans),
            }
        )
    result = collect_rows(without_python(queries.personal_data(spark, odd_folder)))
    assert collect_sorted_tuples(
        row | {"spans": bool(row["spans"])} for row in result
    ) == collect_sorted_tuples(expected)


BACKGROUND_TEXTS = [
    "write to the baker in town 75020 or call the builder about a job"
] * 40
PII_TEXTS = [
    "Write to Quenby in town 75013: q@home.example.",
    "Call Quenby, the luthier, about a job: Q@HOME.example or +1 555 010 0199",
    "a job 1.2.3.4@in.town or 🚏 9.9.9.9",
]


@pytest.mark.parametrize("busy_keys", [2, 10_000])
def test_quasi_identifiers_are_generalised_or_removed(spark, set_limit, busy_keys):
    set_limit(skew.MAX_HOT_KEYS, busy_keys)
    sanitised = sanitise(
        documents(spark, PII_TEXTS + BACKGROUND_TEXTS),
        RedactionPolicy(taxonomy={"luthier": "builder"}),
    )
    assert [text for _, text in collect_sorted_tuples(sanitised)] == [
        "Write to  in town 75*: [EMAIL].",
        "Call , the builder, about a job: [EMAIL] or [PHONE]",
        "a job [EMAIL] or 🚏 [IP]",
        *BACKGROUND_TEXTS,
    ]


def test_redacts_listed_names_and_respects_min_texts(spark):
    texts = [
        "Ann Lee met Quenby, the luthier",
        "ANN LEE wrote to Quenby",
        "Ann Leek is a baker",
        *BACKGROUND_TEXTS,
    ]
    policy = RedactionPolicy(
        [*PII_PATTERNS, build_name_pattern(["Ann Lee"])], min_texts=2
    )
    sanitised = [
        text
        for _, text in collect_sorted_tuples(sanitise(documents(spark, texts), policy))
    ]
    assert sanitised == ["[NAME] met , the luthier", "[NAME] wrote to ", *texts[2:]]


def test_only_texts_with_pii_are_modified(odd_docs, odd_rows):
    sanitised = collect_rows(sanitise(odd_docs))
    other_columns = [name for name in odd_docs.columns if name != "text"]
    assert list(sanitised[0]) == odd_docs.columns and collect_sorted_tuples(
        sanitised, *other_columns
    ) == collect_sorted_tuples(odd_rows, *other_columns)
    assert not any(brute_force.identifiers(row["text"]) for row in sanitised)
    assert all(
        row in sanitised for row in odd_rows if not brute_force.identifiers(row["text"])
    )


def test_detects_quasi_identifiers_across_intervening_numbers_and_addresses(spark):
    common_texts = ["born 1984, pays with a card, or ask support@shop.example"] * 40
    texts = [
        "Quenby, born 1984, pays with 4111 1111 1111 1111",
        *["Zorn, ask support@shop.example or z@z.example"] * 2,
    ]
    other_texts = ["Zorn pays"] + ["or ask"] * 400
    sanitised = sanitise(
        documents(spark, texts + common_texts + other_texts),
        RedactionPolicy(max_disclosure=0.9),
    )
    assert [text for _, text in collect_sorted_tuples(sanitised)][:3] == [
        ", born 1984, pays with [CARD]",
        *[", ask [EMAIL] or [EMAIL]"] * 2,
    ]


@pytest.mark.parametrize(("block_entities", "min_texts"), [(1, 1), (32, 2)])
def test_quasi_identifiers_match_brute_force_document_cooccurrence(
    spark, dice, block_entities, min_texts
):
    session = spark.newSession()
    session.conf.set("spark.hopline.llm.entitiesPerBlock", block_entities)
    words = [f"w{i}" for i in range(150)] + [f"u{i}@h.example" for i in range(50)]
    texts = [
        " ".join([*dice.choices(words, k=dice.randrange(15)), "all@h.example"])
        for _ in range(60)
    ]
    texts += texts[:5]
    terms, entities = (
        [set(re.findall(pattern, text)) for text in texts]
        for pattern in (r"\w+", r"\S+@\S+")
    )

    def discloses_entity(term: str, entity: str) -> bool:
        matching_texts = [
            text
            for i, text in enumerate(texts)
            if term in terms[i] and entity in entities[i]
        ]
        term_doc_freq = sum(term in doc_terms for doc_terms in terms)
        inverse_entity_freq = len(texts) / sum(
            entity in doc_entities for doc_entities in entities
        )
        return (
            inverse_entity_freq > 1
            and len(set(matching_texts)) >= min_texts
            and math.log(
                len(matching_texts) * inverse_entity_freq / term_doc_freq,
                inverse_entity_freq,
            )
            >= 0.8
        )

    expected = {
        (doc_id, term.start())
        for doc_id, text in enumerate(texts)
        for term in re.finditer(r"w\d+", text)
        if any(discloses_entity(term[0], entity) for entity in entities[doc_id])
    }
    rows = collect_rows(
        find_pii_spans(
            documents(session, texts),
            RedactionPolicy(max_disclosure=0.8, min_texts=min_texts),
        )
    )
    actual = {
        (row["doc_id"], span["start"])
        for row in rows
        for span in row["spans"]
        if span["kind"] != "email"
    }
    assert expected and actual == expected


def test_duplicate_rows_are_sanitised_like_single_rows_without_leaving_partial_names(
    spark,
):
    docs = documents(
        spark,
        ["Write to Bakewell: q@home.example", "a bakeware job", *BACKGROUND_TEXTS],
    )
    sanitised = sanitise(docs.union(docs.where("doc_id = 0")))
    assert (
        collect_sorted_tuples(sanitised.where("doc_id = 0"), "text")
        == [("Write to : [EMAIL]",)] * 2
    )


def test_cooccurrence_pairs_grow_linearly_with_contact_list_length(spark, monkeypatch):
    original_meetings_of = sanitisation.meetings_of
    pair_counts = []

    def record_pair_count(*args):
        pair_counts.append((pairs_df := original_meetings_of(*args)).count())
        return pairs_df

    monkeypatch.setattr(sanitisation, "meetings_of", record_pair_count)
    for n_contacts in (100, 200):
        contacts = [f"surname{i} u{i}@h.example" for i in range(n_contacts)]
        sanitised = sanitise(
            documents(spark, [" ".join(contacts), *contacts, *BACKGROUND_TEXTS])
        )
        assert sanitised.where("contains(text, 'surname')").isEmpty()
    assert pair_counts == [400, 800]

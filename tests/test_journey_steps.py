"""Check that Spark's JSON parser and the fallback parser read stored journeys identically."""

import json
import random
from itertools import product

from hopline.sources.journey_documents import FIELD_TYPES, parse_bodies
from tests.support.plans import get_physical_plan

# Synthetic steps, most of them deliberately malformed, paired with their expected parsed values.
STEP_CASES = [
    ({"node": 7, "time": "08:00:00", "wentBy": "walk"}, (7, "08:00:00", "walk")),
    (
        {"node": 2**62 + 1, "time": "", "wentBy": "transport"},
        (2**62 + 1, "", "transport"),
    ),
    ({"node": None, "wentBy": "walk"}, (None, None, "walk")),
    ({"node": "7", "time": 8, "wentBy": True}, (None, None, None)),
    ({"node": 7.0, "time": ["08:00:00"], "wentBy": {"by": "bus"}}, (7, None, None)),
    ({"node": 7.5, "time": "x", "wentBy": "y"}, (None, "x", "y")),
    ({"node": 2**70, "time": "x", "wentBy": "y", "line": 3}, (None, "x", "y")),
    ({"Node": 7, "Time": "x", "WentBy": "y"}, (None, None, None)),
    *((step, (None, None, None)) for step in (None, {}, [], 7, "walk")),
]

# A synthetic journey with space-separated tokens, and the replacement tokens used to fuzz it.
JOURNEY_JSON = """{ "depart" : { "type" : "Point" , "coordinates" : [ 43.5 , 5 ] } , "destination" : null , "time_car" : 450
, "ratio_car_transport" : 1.5 , "steps" : [ { "node" : 7 , "time" : "8:00:00" , "wentBy" : "walk" } , {} ] , "extra" :
[ 1 ] , "zone" : "Gen\\u00e8ve" }"""
JSON_TOKENS = r"""null true 450.0 4.5e2 450.5 "450" "" "NaN" NaN -Infinity 1e999 007 +1 9223372036854775808 'a' [] {} [null]
[[1]] [{}] "zone" "Zone" "z\u006fne" "time" "steps" "time_car" "\ud800" "\x" "a\"b" /**/ , : [ ] { }""".split()


def collect_parsed_bodies(spark, bodies: list[str | None]) -> list:
    df = spark.createDataFrame(list(enumerate(bodies)), "n INT, body STRING")
    return parse_bodies(df).orderBy("n").select("readable", *FIELD_TYPES).collect()


def test_steps_are_parsed_independently(spark):
    sequences = [
        cases for length in range(4) for cases in product(STEP_CASES, repeat=length)
    ]
    rows = collect_parsed_bodies(
        spark,
        [json.dumps({"steps": [step for step, _ in cases]}) for cases in sequences],
    )
    assert [list(map(tuple, row.steps)) for row in rows] == [
        [expected for _, expected in cases] for cases in sequences
    ]


def test_primary_and_fallback_parsers_agree_on_fuzzed_journeys(spark):
    tokens = JOURNEY_JSON.split()
    rng = random.Random(5)
    replacements = list(product(range(1, len(tokens)), JSON_TOKENS))
    mutations = [dict([pair]) for pair in replacements] + [
        dict(rng.sample(replacements, 2)) for _ in range(3000)
    ]
    suffixes = [
        " ".join(mutation.get(i, tokens[i]) for i in range(1, len(tokens)))
        for mutation in mutations
    ]
    # A value of the wrong type is parsed as null and routes the whole body to the fallback parser.
    primary, fallback = (
        collect_parsed_bodies(spark, [prefix + suffix for suffix in suffixes])
        for prefix in ("{", '{"stops_density": "",')
    )
    assert [
        suffix
        for suffix, left, right in zip(suffixes, primary, fallback)
        if left != right
    ] == []
    assert 500 < sum(row.readable for row in primary) < len(primary) - 500


def test_fields_with_escaped_keys_are_type_checked(spark):
    bodies = [r'{"z\u006fne": 5}', r'{"z\u006fne": "A"}', '{"zone"\n:\t5}']
    assert [
        (row.readable, row.zone) for row in collect_parsed_bodies(spark, bodies)
    ] == [(True, None), (True, "A"), (True, None)]


def test_body_must_be_a_single_json_object(spark):
    # Payloads crafted to break out of the JSON array that wraps each body during parsing.
    injection_payloads = [
        '{}],"_journeys":[{}',
        '{},{"zone":"_journeys"}]}',
        r'{}],"\u005fjourneys":[{}',
        '{},{}],"x":[{}',
    ]
    bodies = [*injection_payloads, "{} {}", "{},{}", "{},", "[{}]", "null", "", None]
    assert [
        body
        for body, row in zip(bodies, collect_parsed_bodies(spark, bodies))
        if row.readable
    ] == []


def test_well_typed_and_truncated_bodies_parse_without_python_udfs(spark):
    bodies = [
        JOURNEY_JSON,
        JOURNEY_JSON[:40],
        '{"zone": "A", "time_car": 1, "zone": "B", "time_car": null}',
    ]
    parsed_df = parse_bodies(
        spark.createDataFrame(list(enumerate(bodies)), "n INT, body STRING")
    ).orderBy("n")
    assert "Python" not in get_physical_plan(parsed_df)
    assert [(row.zone, row.time_car) for row in parsed_df.collect()] == [
        ("Genève", 450),
        (None, None),
        ("B", None),
    ]

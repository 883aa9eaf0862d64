"""Credential scan tests: strong matches agree with reference regexes, and weak ones require a complementary match.

All keys, passwords and addresses in this file are fake.
"""

import hashlib
import random
import re
from dataclasses import replace
from itertools import product

from pyspark.sql import functions as F

from marketbars.llm import credentials, queries
from marketbars.llm.credentials import RULES, Role, Rule, find_credentials
from tests.llm.corpus import (
    get_text_by_id,
    write_documents,
    documents,
    generate_text,
    with_edge_case_rows,
)
from tests.support import assert_rows_equal

FAKE_ACCESS_KEY = "AKIA" + "EXAMPLE0" * 2
FAKE_SECRET = "madeUp0ForThis1Test/" * 2
STRONG_PATTERNS = [
    (
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]+", 0, 32),
]


def find_strong_spans(text):
    return sorted(
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, pattern, group, min_length) in enumerate(STRONG_PATTERNS)
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match[group]) >= min_length
    )


def test_strong_matches_agree_with_reference_regexes(spark, tmp_path):
    fragments = [
        *"token API_Key ſecret passwd = : 😀 abcd AKIA ABCDEF".split(),
        " ",
        '"',
        "\n\n",
        "0f" * 8,
    ]
    rng = random.Random(0)
    fuzz_texts = ["".join(rng.choices(fragments, k=60)) for _ in range(400)]
    boundary_cases = [
        "token=secret = abcdefgh",
        "token=abcdefg",
        "token==abcdefg",
        "a" * 31,
        "a" * 32,
        FAKE_ACCESS_KEY[:15],
        FAKE_ACCESS_KEY[:16],
    ]
    rows = with_edge_case_rows(
        [
            *fuzz_texts,
            *boundary_cases,
            f"{generate_text(1, 50_000)} {FAKE_ACCESS_KEY}",
            f"token={'1' * 32} {FAKE_ACCESS_KEY} " * 3_000,
        ]
    )
    result = queries.credential_scan(spark, write_documents(tmp_path, rows)).toArrow()
    expected = []
    reported_spans = {
        row["doc_id"]: row["spans"].split(",") for row in result.to_pylist()
    }
    for doc_id, text in get_text_by_id(rows).items():
        spans = [
            f"{kind}:{start}:{end}" for start, _, kind, end in find_strong_spans(text)
        ]
        counts = [
            sum(span.startswith(kind) for span in spans) for kind, *_ in STRONG_PATTERNS
        ]
        expected.append(
            (doc_id, *counts, hashlib.sha256(",".join(spans).encode()).hexdigest())
        )
        assert set(spans) <= set(reported_spans[doc_id])
    assert_rows_equal(result.drop_columns("spans"), expected)


def test_weak_matches_require_nearby_complementary_match(spark):
    cases = {
        "pwd=abc": [],
        "user=ann at https://db.example.test": [],
        f"pwd=abc {FAKE_SECRET}": [],
        "😀 user=ann pwd=abc": [("login", "user=ann"), ("password", "pwd=abc")],
        f"{FAKE_ACCESS_KEY}\n{FAKE_SECRET}": [
            ("access", FAKE_ACCESS_KEY),
            ("opaque", FAKE_SECRET),
        ],
        f"{FAKE_ACCESS_KEY}\n \n{FAKE_SECRET}": [("access", FAKE_ACCESS_KEY)],
        f"host: a.test{' ' * 30}key=1": [
            ("host", "host: a.test"),
            ("password", "key=1"),
        ],
        f"host: a.test{' ' * 31}key=1": [],
        "login=ann password=longenough": [
            ("login", "login=ann"),
            ("assign", "password=longenough"),
        ],
        "mysql://ann:abc@db.test": [
            ("url", "mysql://ann:abc@db.test"),
            ("userinfo", "://ann:abc@"),
        ],
    }
    spans_by_id = dict(
        find_credentials(documents(spark, enumerate(cases)), reach=30).collect()
    )
    for doc_id, (text, expected) in enumerate(cases.items()):
        assert [
            (span.kind, text[span.start : span.end]) for span in spans_by_id[doc_id]
        ] == expected
        assert all(span.linked == (len(expected) > 1) for span in spans_by_id[doc_id])


def test_prefilters_have_no_false_negatives(spark):
    key_names = """password passwd passphrase pass pwd secret token key apikey api_key user username user_name userid
        user_id login clientid client_id accountid account_id keyid key_id host hostname host_name server endpoint"""
    assignments = product(
        ("", "😀"),
        f"{key_names} {key_names.upper()}".split(),
        ("", '"', "'"),
        ("", " ", "  ", " " * 40),
        ":=",
    )
    cases = [f"{''.join(assignment)} made-up.test" for assignment in assignments]
    token_cases = product(" \n😀", range(50), (FAKE_SECRET[:24], "0f" * 16), ("", "."))
    cases += [
        f"{padding * length}{token}{suffix}"
        for padding, length, token, suffix in token_cases
    ]
    cases += [
        FAKE_ACCESS_KEY,
        "ssh://db.test",
        "://ann:abc@",
        f"{'a b ' * 500_000}{FAKE_SECRET}",
    ]
    docs_df = documents(spark, with_edge_case_rows(cases))
    # Mark every rule as strong so that standalone weak matches are reported too.
    rules = [replace(rule, strong=True) for rule in RULES]
    result = sorted(find_credentials(docs_df, rules).collect())
    assert result == sorted(
        find_credentials(docs_df, [replace(rule, cue=None) for rule in rules]).collect()
    )
    assert {doc_id for doc_id, spans in result if spans} >= set(range(len(cases)))


def test_prefilters_reject_ordinary_prose(spark):
    docs_df = documents(
        spark,
        [
            (
                1,
                f"Note: the user lost a key at 12:30, so x = y.\n====\n\n{generate_text(1, 2_000)}",
            )
        ],
    )
    assert not any(docs_df.select(*(rule.cue(F.col("text")) for rule in RULES)).first())


def test_rule_scans_only_texts_matching_its_prefilter(spark):
    rules = [
        Rule(
            "pin",
            Role.SECRET,
            r"\d{4}",
            strong=True,
            cue=lambda text: text.contains("pin"),
        )
    ]
    result_df = find_credentials(
        documents(spark, [(1, "pin 1234"), (2, "year 1234"), (3, None)]), rules
    )
    assert_rows_equal(
        result_df.select("doc_id", F.size("spans")), [(1, 1), (2, 0), (3, 0)]
    )
    assert find_credentials(documents(spark, []), rules).isEmpty()


def test_shared_prefilter_is_evaluated_once(spark, capsys):
    credentials._find_candidate_rows(documents(spark, [(1, "text")]), RULES).explain()
    assert capsys.readouterr().out.count("RLIKE") == 2


def test_scan_plan_has_no_python_udfs_or_cross_joins(spark, monkeypatch, capsys):
    monkeypatch.setattr(credentials, "materialize", lambda df: df)
    find_credentials(documents(spark, [(1, "text")])).explain()
    plan = capsys.readouterr().out
    assert "LeftSemi" in plan
    assert not re.search("Python|Pandas|Arrow|NestedLoop|Cartesian", plan)

import hashlib
import random
import re
from collections import Counter

import pytest

from tallymart.llm.queries import secret_spans
from tallymart.llm.secrets import (
    FORMAT_RULES,
    RULES,
    SecretRule,
    find_secrets,
    redact_secrets,
)
from tallymart.llm.trigrams import (
    MATCH_ALL,
    TrigramQuery,
    build_postings,
    find_candidates,
    regex_to_query,
)
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    make_corpus,
    count_value_combinations,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support.spark import get_physical_plan

# All credentials in this file are fake test data.
HEX = "0123456789abcdef"
ACCESS = "AKIA" + "X7" * 8
SECRET_ROWS = [
    (20, f'\U0001f600é PassWord\' = "{HEX}" and {HEX[1:]} and z{HEX}0'),
    (21, f"api_key:{ACCESS} {ACCESS[:17]} {ACCESS[:18]} apikey=short"),
    (22, "token=secret: abcdefghijklmn, but secret: abcdefghijklmn"),
    (22, "the same id with a clean text"),
    (None, f"{ACCESS}"),
    (
        23,
        "ghp_"
        + "Zy" * 18
        + " xoxb-"
        + "Q1" * 12
        + " sk_live_"
        + "Z" * 24
        + " AIza"
        + "x" * 35,
    ),
    (24, "Bearer eyJxxxxxxxx.eyJyyyyyyyy.zzzzzzzz at https://me:made-up@example.com/"),
    (
        25,
        "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY-----",
    ),
    (26, f"{HEX} " * 3000),
    (27, "paſſword=abcdefghijklmn toKen=abcdefghijklmn"),
]
ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
REFERENCE_RULES = [
    SecretRule("assign", ASSIGNMENT_PATTERN, 2, 12),
    SecretRule("access", "AKIA[A-Z0-9]+", 0, 18),
]
REFERENCE_RULES += [SecretRule("hex", "[0-9a-f]+", 0, 16), *FORMAT_RULES]


def reference_scan(
    text: str | None, rules=REFERENCE_RULES, full_match_kinds=()
) -> tuple:
    spans = [
        (rule.kind, *match.span(0 if rule.kind in full_match_kinds else rule.group))
        for rule in rules
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]
    return tuple(sorted(spans, key=lambda span: span[1]))


def collect_secrets(df) -> Counter:
    return Counter((row.doc_id, tuple(map(tuple, row.secrets))) for row in df.collect())


def matches_query(query: TrigramQuery | str, text: str) -> bool:
    if isinstance(query, str):
        return query in text.lower()
    return (all if query.needs_all else any)(
        matches_query(term, text) for term in query.terms
    )


def test_regex_to_query_extracts_required_trigrams():
    query = regex_to_query("(?i)(Token|api_?key) *=\\d+end")
    assert all(
        matches_query(query, text) for text in ("token end", "API_KEY end", "apikeyend")
    )
    assert not matches_query(query, "token") and not matches_query(query, "api key end")
    assert [
        rule.kind for rule in RULES if regex_to_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]


@pytest.mark.parametrize(
    "pattern",
    ["ab", "abc|x", "(abc)*", r"abc\p{L}", "abc[a[b]]", "abc[a-z&&b]", "(?iu)abc"],
)
def test_patterns_without_guaranteed_trigrams_fall_back_to_full_scan(pattern):
    assert regex_to_query(pattern) == MATCH_ALL


def test_trigram_queries_have_no_false_negatives():
    rng = random.Random(1)

    def generate_pattern(depth: int) -> str:
        atoms = ["a", "b", "ab", "Ba", "[ab]", "[^a]", ".", "(?=a)b"]
        atoms += (
            [f"({generate_pattern(depth - 1)}|{generate_pattern(depth - 1)})"]
            if depth
            else []
        )
        quantifiers = ["", "", "", "", "?", "+", "{2}", "{0,2}"]
        return "".join(rng.choice(atoms) + rng.choice(quantifiers) for _ in range(3))

    texts = ["".join(rng.choices("aabbB", k=rng.randint(3, 9))) for _ in range(150)]
    for pattern in (generate_pattern(1) for _ in range(300)):
        query = regex_to_query(pattern)
        assert all(
            matches_query(query, text) for text in texts if re.search(pattern, text)
        ), pattern


def test_only_documents_with_required_trigrams_are_candidates(spark):
    postings_df = build_postings(
        make_corpus(spark, [(1, "a Token"), (2, "tok ken"), (3, "kia aki")])
    )
    candidates_df = find_candidates(
        postings_df, [regex_to_query("token"), regex_to_query("AKIA")]
    )
    assert dict(candidates_df.collect()) == {1: [True, False], 3: [False, True]}


def test_indexed_search_matches_full_scan(spark, either_join):
    rows = EDGE_CASE_ROWS + SECRET_ROWS
    result_df = find_secrets(
        with_conflicting_columns(make_corpus(spark, rows), "secrets")
    )
    assert collect_secrets(result_df) == Counter(
        (doc_id, reference_scan(text)) for doc_id, text in rows
    )
    assert {span[0] for _, text in rows for span in reference_scan(text)} == {
        rule.kind for rule in RULES
    }
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(result_df))
    assert_conflicting_columns_preserved(result_df)


def test_prebuilt_full_index_supports_new_rules(spark):
    documents_df = make_corpus(spark, SECRET_ROWS)
    rules = [SecretRule("word", "(?i)clean|short"), REFERENCE_RULES[1]]
    result_df = find_secrets(documents_df, rules, build_postings(documents_df))
    assert collect_secrets(result_df) == Counter(
        (doc_id, reference_scan(text, rules)) for doc_id, text in SECRET_ROWS
    )


@pytest.mark.parametrize("rules", [[], REFERENCE_RULES[2:3]])
def test_find_secrets_works_without_indexable_rules(spark, rules):
    result_df = find_secrets(make_corpus(spark, SECRET_ROWS), rules)
    assert collect_secrets(result_df) == Counter(
        (doc_id, reference_scan(text, rules)) for doc_id, text in SECRET_ROWS
    )


def test_sample_report_matches_full_scan(spark, larger_sample):
    def build_report_row(doc_id: int, text: str) -> tuple:
        base_spans, all_spans = (
            reference_scan(text, rules, ["assign"])
            for rules in (REFERENCE_RULES[:3], REFERENCE_RULES)
        )
        counts = [
            sum(span[0] == rule.kind for span in base_spans)
            for rule in REFERENCE_RULES[:3]
        ]
        base_spans, all_spans = (
            ",".join("%s:%d:%d" % span for span in spans)
            for spans in (base_spans, all_spans)
        )
        return (
            doc_id,
            *counts,
            hashlib.sha256(base_spans.encode()).hexdigest(),
            all_spans,
        )

    expected = Counter(
        build_report_row(*row) for row in read_sample_rows(larger_sample)
    )
    assert count_value_combinations(secret_spans(spark, larger_sample)) == expected


def test_report_span_covers_full_assignment_when_value_meets_min_length(
    spark, tmp_path
):
    rows = [(1, f'\U0001f600 Token = "{HEX}"'), (2, "password = elevenchars")]
    make_corpus(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    report_df = secret_spans(spark, str(tmp_path))
    assert count_value_combinations(
        report_df, "doc_id", "n_assign", "spans", "base_sha256"
    ) == Counter(
        (doc_id, count, spans, hashlib.sha256(spans.encode()).hexdigest())
        for doc_id, count, spans in [(1, 1, "assign:2:27,hex:11:27"), (2, 0, "")]
    )


def test_redaction_masks_each_secret_once_and_preserves_other_text(spark, nothing):
    clean_rows = [row for row in EDGE_CASE_ROWS if not reference_scan(row[1])]
    result_df = redact_secrets(
        make_corpus(spark, clean_rows + SECRET_ROWS[:2] + SECRET_ROWS[4:5]), mask="#"
    )
    assert count_value_combinations(result_df) == Counter(clean_rows) + Counter(
        [
            (20, f'\U0001f600é PassWord\' = "#" and {HEX[1:]} and z#'),
            (21, f"api_key:# {ACCESS[:17]} # apikey=short"),
            (None, "#"),
        ]
    )
    assert redact_secrets(nothing).collect() == []

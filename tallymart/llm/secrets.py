"""Secret detection and redaction using only built-in Spark functions.

A trigram index selects candidate (rule, document) pairs, and only those are verified with the
rule's regular expression. Rules with no required trigrams are run against every document.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    get,
    greatest,
    isnull,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from tallymart.llm.corpus import unwrap_row, wrap_row
from tallymart.llm.trigrams import (
    MATCH_ALL,
    build_postings,
    find_candidates,
    regex_to_query,
)
from tallymart.operators.joins import lookup_join
from tallymart.runtime import materialize


@dataclass(frozen=True)
class SecretRule:
    """A detection rule for one kind of secret.

    ``pattern`` is a Java regular expression that must not match the empty string. Matches are
    leftmost and non-overlapping. The secret is capture group ``group``, which must extend to the
    end of the match; use a lookahead to require trailing context. Secrets shorter than
    ``min_length`` are dropped. If ``spans_match`` is set, the reported span covers the full match,
    such as a variable name and its value.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    spans_match: bool = False


# Values assigned to credential-like names, cloud access key IDs, and long hexadecimal keys.
GENERIC_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", "[0-9a-f]{16,}"),
)
# Documented formats of common tokens and keys.
FORMAT_RULES = (
    SecretRule("github", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{20,}"),
    SecretRule("stripe", r"\b[sr]k_live_[A-Za-z0-9]{20,}"),
    SecretRule("google", r"\bAIza[A-Za-z0-9_-]{35}"),
    SecretRule(
        "jwt", r"\beyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"
    ),
    SecretRule("bearer", r"\bBearer ([A-Za-z0-9+/_.=-]{20,})", group=1),
    SecretRule("url", r"://[^\s:/@]+:([^\s/@]+)(?=@)", group=1),
    SecretRule(
        "pem",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[^-]*-----END [A-Z ]*PRIVATE KEY-----",
    ),
)
RULES = GENERIC_RULES + FORMAT_RULES

SPANS_TYPE = "array<struct<start: int, rule: int, end: int>>"


def find_secrets(
    documents: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    postings: DataFrame | None = None,
) -> DataFrame:
    """Add a ``secrets`` array of ``kind``, ``start`` and exclusive ``end``, in code points.

    Secrets are sorted by start offset, then by rule order. Spans from different rules may overlap.
    The full text is searched, and null or empty texts yield an empty array. Rows with a duplicate
    ``doc_id`` are each verified against their own text, and rows with a null ``doc_id`` are checked
    against every rule. Empty input gives empty output. Other columns pass through unless they
    collide with an output column.

    Args:
        postings: A precomputed index of these documents from ``build_postings``. By default, one
            is built for the trigrams that the rules require.
    """
    wrapped, secrets = _scan(documents, rules, postings)
    return unwrap_row(wrapped, {"secrets": secrets})


def redact_secrets(
    documents: DataFrame, rules: Sequence[SecretRule] = RULES, mask: str = "[REDACTED]"
) -> DataFrame:
    """Replace each secret that ``find_secrets`` detects in ``text`` with ``mask``.

    Overlapping secrets share a single mask. All rows are preserved, and null texts remain null.
    """
    wrapped, secrets = _scan(documents, rules, None)
    text = col("row.text")

    def make_state(redacted: Column, end: Column) -> Column:
        return struct(redacted.alias("done"), end.alias("end"))

    def redact(acc: Column, secret: Column) -> Column:
        gap = substr(text, acc["end"] + 1, secret["start"] - acc["end"])
        chunk = when(secret["start"] >= acc["end"], concat(gap, lit(mask)))
        return make_state(
            concat(acc["done"], chunk.otherwise("")),
            greatest(acc["end"], secret["end"]),
        )

    def finish(acc: Column) -> Column:
        return concat(acc["done"], substr(text, acc["end"] + 1))

    return unwrap_row(
        wrapped,
        {"text": aggregate(secrets, make_state(lit(""), lit(0)), redact, finish)},
    )


def _scan(
    documents: DataFrame, rules: Sequence[SecretRule], postings: DataFrame | None
) -> tuple[DataFrame, Column]:
    """Return the wrapped documents joined to their candidate flags, and the secrets expression."""
    queries = [regex_to_query(rule.pattern) for rule in rules]
    selective_queries = [query for query in queries if query != MATCH_ALL]
    if postings is None:
        postings = build_postings(
            documents, set().union(*(q.trigrams() for q in selective_queries))
        )
    candidate_flags = materialize(find_candidates(postings, selective_queries))
    wrapped = lookup_join(
        wrap_row(documents, doc_id=col("doc_id")), candidate_flags, "doc_id"
    )

    text = col("row.text")
    empty_spans = array().cast(SPANS_TYPE)
    spans_by_rule = []
    for rule_index, (rule, query) in enumerate(zip(rules, queries)):
        is_candidate = lit(True)
        if query != MATCH_ALL:
            flag = col("satisfies")[selective_queries.index(query)]
            is_candidate = coalesce(flag, isnull("doc_id"))
        verified = when(
            is_candidate & text.rlike(rule.pattern),
            _match_spans(text, rule, rule_index),
        )
        spans_by_rule.append(verified.otherwise(empty_spans))

    kinds = lit([rule.kind for rule in rules]).cast("array<string>")
    return wrapped, transform(
        sort_array(concat(empty_spans, *spans_by_rule)),
        lambda span: struct(
            kinds[span["rule"]].alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
        ),
    )


def _match_spans(text: Column, rule: SecretRule, rule_index: int) -> Column:
    """Return the spans of the secrets that match ``rule``.

    Spark does not return match offsets, so they are derived from cumulative gap and match lengths.
    """
    matches, secrets = (
        regexp_extract_all(text, lit(rule.pattern), group) for group in (0, rule.group)
    )
    offset_deltas = zip_with(
        split(text, rule.pattern),
        matches,
        lambda gap, match: F.length(gap) + F.length(match),
    )

    def span_length_or_null(match: Column, secret: Column) -> Column:
        span_text = match if rule.spans_match else secret
        return when(F.length(secret) >= rule.min_length, F.length(span_text))

    spans = zip_with(
        _prefix_sums(offset_deltas),
        zip_with(matches, secrets, span_length_or_null),
        lambda end, length: struct(
            (end - length).alias("start"),
            lit(rule_index).alias("rule"),
            end.alias("end"),
        ),
    )
    return F.filter(spans, lambda span: span["start"].isNotNull())


def _prefix_sums(values: Column) -> Column:
    """Compute prefix sums by stride doubling, which avoids copying the array for each element."""

    def scan_step(sums: Column, exponent: Column) -> Column:
        stride = F.pow(lit(2), exponent).cast("int")
        return transform(
            sums, lambda total, i: total + coalesce(get(sums, i - stride), lit(0))
        )

    return aggregate(
        sequence(lit(0), log2(size(values)).cast("int")), values, scan_step
    )

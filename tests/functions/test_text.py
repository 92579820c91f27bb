"""Tests for the text functions. All email addresses are synthetic."""

import hashlib

from tallymart.functions.text import (
    email_domain,
    mask_email_local_part,
    looks_like_email,
    normalize_code,
    stable_hash,
)
from tests.support.spark import evaluate_on_texts


def test_normalize_code_trims_spaces_but_keeps_other_whitespace(spark):
    expected = {
        " web ": "WEB",
        "\tweb\n": "\tWEB\n",
        "  ": "",
        "café straße": "CAFÉ STRASSE",
        None: None,
    }
    assert evaluate_on_texts(spark, normalize_code("text"), expected) == expected


def test_looks_like_email_requires_dot_after_at_sign(spark):
    expected = {
        "a@example.org": True,
        "@.": True,
        "a@b.c@d": True,
        "a@b\n.c": True,
        "a.b@localhost": False,
        "example.org": False,
        "": False,
        None: None,
    }
    assert evaluate_on_texts(spark, looks_like_email("text"), expected) == expected


def test_email_domain_ends_at_second_at_sign(spark):
    expected = {
        "a@Example.org ": "Example.org ",
        "a@b@c": "b",
        "a@": "",
        "nobody": "",
        None: None,
    }
    assert evaluate_on_texts(spark, email_domain("text"), expected) == expected


def test_email_is_masked_up_to_last_at_sign(spark):
    expected = {
        "sam@example.org": "*****@example.org",
        "a@b@example.org": "*****@example.org",
        "two\nlines@example.org": "*****@example.org",
        "@example.org": "@example.org",
        "nobody": "nobody",
        None: None,
    }
    assert evaluate_on_texts(spark, mask_email_local_part("text"), expected) == expected


def test_stable_hash_is_reproducible_outside_spark(spark):
    texts = ["", "O1", "O1-2", "名前", *map(str, range(20))]
    expected = {
        text: int(hashlib.md5(text.encode()).hexdigest()[:8], 16) for text in texts
    }
    assert evaluate_on_texts(spark, stable_hash("text"), texts) == expected

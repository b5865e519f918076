"""Tests for PII pseudonymization. All names, addresses and numbers are synthetic."""

import re
import unicodedata

import pytest

from firstlight.llm import jobs
from firstlight.llm.pii import GIVEN_NAMES, pseudonymize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    read_sample_texts,
)

KEY = b"made-up key"
PII_PATTERN = r"[\w.]+@[\w.]+\w|\d+\.\d+\.\d+\.\d+|\b\d{16}\b|\(\d{3}\) \d{3}-\d{4}"


def pseudonymize_texts(spark, texts, key=KEY, **options):
    return [
        row["text"]
        for row in collect_sorted(pseudonymize(documents(spark, texts), key, **options))
    ]


def shape(text):
    """Return a format mask: letters map to script and case, digits to 9, the rest is unchanged."""
    return [
        (unicodedata.name(char).split()[0], char.isupper()) if char.isalpha() else char
        for char in re.sub(r"\d", "9", text)
    ]


def passes_luhn(number):
    digits = [int(digit) for digit in re.findall(r"\d", number)][::-1]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def test_surrogates_preserve_format_and_script(spark):
    originals = [
        "Jo.Doe-7@Mail.example.com",
        "иван.петров@почта.рф",
        "192.0.2.44",
        "4111 1111 1111 1111",
        "4000000000000001",
        "078-05-1120",
        "(202) 555-0143",
        "+442079460000",
    ]
    surrogates = pseudonymize_texts(spark, originals)
    assert not set(surrogates) & set(originals)
    assert list(map(shape, surrogates)) == list(map(shape, originals))
    assert surrogates[0].endswith(".com") and surrogates[1].endswith(".рф")
    assert all(int(octet) < 256 for octet in surrogates[2].split("."))
    assert [(card[0], passes_luhn(card)) for card in surrogates[3:5]] == [
        ("4", True),
        ("4", False),
    ]
    assert pseudonymize_texts(spark, originals[:3]) == surrogates[:3]
    assert not set(pseudonymize_texts(spark, originals, key=b"another key")) & set(
        surrogates
    )


def test_entity_gets_same_surrogate_across_formats(spark, no_broadcasts):
    texts = ["+1 (202) 555-0143", "202.555.0143", "Jo@Example.com", "jo@example.com"]
    international, dotted, capitalized, lowercase = pseudonymize_texts(spark, texts)
    assert international == "+1 ({}) {}-{}".format(*dotted.split(".")) != texts[0]
    assert capitalized.lower() == lowercase != texts[3]


def test_names_preserve_gender_script_and_coreference(spark):
    texts = [
        "Anna Lindqvist met John ; Dr. Lindqvist left . Lindqvist and Anna",
        "Ольга Петрова",
    ]
    latin, russian, chinese = pseudonymize_texts(spark, [*texts, "请问王小明先生"])
    female_name, surname, _, male_name, *_ = latin.split()
    assert (
        latin
        == f"{female_name} {surname} met {male_name} ; Dr. {surname} left . {surname} and {female_name}"
    )
    assert female_name in set(GIVEN_NAMES["Latin", "female"]) - {"Anna"}
    assert male_name in set(GIVEN_NAMES["Latin", "male"]) - {"John"}
    assert surname != "Lindqvist" and shape(surname) == shape("Lindqvist")
    given_name, surname = russian.split()
    assert given_name in set(GIVEN_NAMES["Cyrillic", "female"]) - {"Ольга"}
    assert (
        surname != "Петрова"
        and surname.endswith("ова")
        and shape(surname) == shape("Петрова")
    )
    assert re.fullmatch("请问...先生", chinese) and "王小明" not in chinese


def test_ibans_stay_valid_and_gendered_surnames_stay_consistent(spark):
    ibans = [
        "DE89 3704 0044 0532 0130 00",
        "DE89370400440532013000",
        "GB82WEST12345698765432",
    ]
    *surrogates, full_names = pseudonymize_texts(
        spark, [*ibans, "Иван Петров Ольга Петрова"]
    )
    assert surrogates[0].replace(" ", "") == surrogates[1]
    for surrogate, original in zip(surrogates, ibans):
        assert (
            surrogate != original
            and surrogate[:2] == original[:2]
            and shape(surrogate) == shape(original)
        )
        rearranged = (surrogate[4:] + surrogate[:4]).replace(" ", "")
        assert int("".join(str(int(char, 36)) for char in rearranged)) % 97 == 1
    _, male_surname, _, female_surname = full_names.split()
    assert female_surname == f"{male_surname}а" != "Петрова"


@pytest.mark.parametrize("max_draws", [1, 8])
def test_surrogates_stay_unique_in_small_value_space(spark, max_draws):
    originals = [".".join(str(number)) for number in range(1111, 1811)]
    surrogates = pseudonymize_texts(spark, originals, max_draws=max_draws)
    assert len(set(surrogates)) == len(originals) and not set(surrogates) & set(
        originals
    )
    assert any(text.startswith("[ip-") for text in surrogates) == (max_draws == 1)


def test_texts_without_pii_are_unchanged(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "v1.2.3.4.5 on 2024-03-10 at 1710376015142 for 3.50 @noon",
        "a." * 200_000,
    ]
    assert pseudonymize_texts(spark, texts) == texts


def test_handles_duplicate_rows_duplicate_ids_and_long_texts(spark):
    texts = [
        "to a@example.com",
        "to a@example.com",
        "b@example.com",
        "a@example.com, " * 10_000,
    ]
    rows = pseudonymize(documents(spark, texts, [1, 1, 1, None])).collect()
    other_text, first_text, duplicate_text, long_text = sorted(
        (row.text for row in rows), key=len
    )
    assert first_text == duplicate_text != texts[0] and other_text not in (
        texts[2],
        first_text[3:],
    )
    assert long_text == f"{first_text[3:]}, " * 10_000


def test_replaces_only_pii_in_sample_data(spark, sample_dir):
    rows = collect_sorted(jobs.pseudonymized_documents(spark, sample_dir))
    pairs = set()
    for row, text in zip(rows, read_sample_texts(sample_dir), strict=True):
        assert re.split(PII_PATTERN, row["text"]) == re.split(PII_PATTERN, text)
        pairs |= set(
            zip(re.findall(PII_PATTERN, text), re.findall(PII_PATTERN, row["text"]))
        )
    originals, surrogates = map(set, zip(*pairs))
    assert (
        len(originals) == len(surrogates) == len(pairs) and not originals & surrogates
    )

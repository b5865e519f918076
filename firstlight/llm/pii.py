"""Pseudonymize PII with realistic, format-preserving surrogates.

Mentions are normalized to *entities*, so a phone number matches regardless of punctuation. Each
entity's surrogate is drawn from a keyed hash, and redrawn if it collides with another surrogate or
a real entity in the corpus. The mapping is therefore one-to-one and consistent across documents.
Only built-in Spark functions are used.
"""

import hashlib
import hmac
import string
from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    conv,
    create_map,
    explode,
    format_string,
    initcap,
    left,
    length,
    lit,
    lower,
    lpad,
    overlay,
    pmod,
    posexplode,
    regexp_extract,
    regexp_replace,
    replace,
    reverse,
    sha2,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    unhex,
    upper,
    when,
    xxhash64,
    zip_with,
)

from firstlight.llm.columns import (
    annotate_documents,
    doc_key,
    doc_text,
    let,
    extract_matches,
)
from firstlight.operators.skew import join_lookup, unique_column_name
from firstlight.workspace import materialize, scratch_space

GivenNames = Mapping[tuple[str, str], Sequence[str]]

# Common given names that are not also ordinary words, keyed by script and gender.
GIVEN_NAMES: GivenNames = {
    ("Latin", "female"): (
        "Alice Anna Barbara Camille Carmen Claire Elizabeth Emily Emma Hannah Isabel Jane Jennifer "
        "Julia Laura Linda Lucía Maria Marie Mary Olivia Patricia Sabine Sarah Sophie Susan"
    ).split(),
    ("Latin", "male"): (
        "Andreas Antonio Carlos Charles Daniel David François Hans James Javier John José Joseph "
        "Juan Jürgen Klaus Louis Michael Paul Peter Pierre Richard Robert Stefan Thomas William"
    ).split(),
    (
        "Cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Татьяна".split(),
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Дмитрий Иван Михаил Николай Сергей".split(),
    ("Greek", "female"): "Αικατερίνη Βασιλική Δήμητρα Ελένη Μαρία".split(),
    ("Greek", "male"): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος".split(),
}
TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Mme Mlle Monsieur Madame Sr Sra Señor Señora".split()
# Common Chinese family names, and the honorifics that follow a name.
_HAN_SURNAMES = "王李张刘陈杨黄赵吴周徐孙马朱胡郭何林罗高郑梁谢宋唐许韩冯邓曹"
_HAN_TITLES = "先生|女士|小姐"
# Suffixes that mark gender in Russian and Greek family names.
_GENDERED_ENDING = "(?<=..)(?:[оеё]ва?|ина?|ск(?:ий|ая)|ος|ου|ης|ας)$"

# Each character's replacement comes from the first alphabet whose pattern matches it.
_ALPHABETS = {
    "[0-9]": string.digits,
    "[aeiouà-æè-ïò-öø-ü]": "aeiou",
    "[аеёиоуыэюя]": "аеиоу",
    r"\p{IsCyrillic}": "бвгдзклмнпрстш",
    "[αεηιουωά-ίό-ώ]": "αεηιουω",
    r"\p{IsGreek}": "βγδθκλμνπρτφχ",
    f"[{_HAN_SURNAMES}]": _HAN_SURNAMES,
    r"\p{IsHan}": "安波晨春丹冬光海华嘉建杰静乐力明宁平青秋文晓欣新宇云",
    r"\p{IsHiragana}": "あいうえおかきくけこさしすせそたちつてと",
    r"\p{IsKatakana}": "アイウエオカキクケコサシスセソタチツテト",
    r"\p{IsHangul}": "강경민서성수영우원은재정준지진현",
    r"\p{IsArabic}": "ابتجحدرزسعفقكلمنهوي",
    r"\p{IsHebrew}": "אבגדהוזחטילמנסעקרשת",
    r"\p{L}": "bcdfghjklmnprstvwz",
}

# PII kinds detected by format. A phone's country code is excluded from the mention. Cards don't
# have to pass the Luhn check, since a mistyped number can still identify its owner.
_PII_PATTERNS = {
    "email": r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}",
    "iban": r"[A-Z]{2}\d{2} ?[A-Z\d]{4}(?: ?\d[A-Z\d]{3}){2,6}(?: ?\d{1,3})?",
    "ip": r"(?<!\d\.)(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.\d)",
    "card": (
        r"(?<!\+|\d\.)(?:\d{16}|\d{4}(?:-\d{4}){3}|(?!19|20)\d{4}(?: \d{4}){3}"
        r"|[3-6]\d{12,18}|3\d{3}[ -]\d{6}[ -]\d{4,5})"
    ),
    "ssn": r"\d{3}-\d{2}-\d{4}",
    "phone": (
        r"(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}"
        r"|(?=[\d(])(?<=\+\d{1,3}[ .-])(?:\(\d{1,4}\)|\d)(?:[ .-]?\d){6,11}"
        r"|\+\d{8,15}"
    ),
}
_NUMERIC_KINDS = ("card", "ssn", "phone")
_FAMILY_NAME = r"\p{Lu}(?:['’]\p{Lu})?\p{Ll}{1,40}+(?:-?\p{Lu}\p{Ll}{1,40}+){0,2}"
_ENTITY_KEY = ["kind", "value"]


def pseudonymize(
    docs: DataFrame,
    key: bytes | None = None,
    given_names: GivenNames = GIVEN_NAMES,
    max_draws: int = 8,
) -> DataFrame:
    """Replace PII in ``text`` and list each mention's ``kind`` and ``surrogate`` in ``entities``.

    Detects email and IPv4 addresses, IBANs, card, social security and phone numbers, the
    ``given_names``, and family names that follow a given name or title. A detected family name is
    also replaced where it appears on its own in the same text.

    Surrogates preserve length, punctuation, case and script. Emails keep their top-level domain,
    cards their first digit and Luhn remainder, and IBANs their country, with valid check digits.
    Family names keep any gendered suffix, and variants of a name draw the same stem. Given names
    are permuted within their script and gender. If all ``max_draws`` attempts collide because the
    format's value space is nearly exhausted, the entity falls back to a long bracketed tag.

    The same ``key`` gives an entity the same first candidate in any corpus, but is exposed in query
    plans. It defaults to a digest of all entities, which requires the original data to compute.

    Null texts and texts without PII are unchanged and get an empty list. Each row is processed
    based on its own text, even if it is a duplicate or its ``doc_id`` is null or not unique.
    """
    text = doc_text()
    names = sorted(set(chain(*given_names.values())))
    has_pii = text.rlike(_with_word_boundaries(_mention_pattern(names)))
    pii_col = unique_column_name(docs, "replacements")
    with scratch_space(docs.sparkSession) as persist:
        mentions = materialize(_find_mentions(docs.filter(has_pii), names))
        entities = materialize(mentions.select(*_ENTITY_KEY).distinct())
        surrogates = _assign_surrogates(
            entities, key or _fingerprint_entities(entities), given_names, max_draws
        )
        replacements = join_lookup(mentions, surrogates, _ENTITY_KEY, salt_by=["doc"])
        annotated = annotate_documents(
            docs, _collect_by_document(replacements), pii_col, persist, has_pii
        )

    gaps = split(text, _document_mention_pattern(text, names))
    segments = zip_with(
        gaps,
        col(pii_col)["surrogate"],
        lambda gap, surrogate: concat_ws("", gap, surrogate),
    )
    empty_entities = array().cast("array<struct<kind string, surrogate string>>")
    output_cols = {
        "text": when(col(pii_col).isNull(), col("text")).otherwise(
            array_join(segments, "")
        ),
        "entities": coalesce(pii_col, empty_entities),
    }
    return annotated.withColumns(output_cols).drop(pii_col)


def _literal_alternation(literals: Sequence[str]) -> str:
    return "(?:{})".format(
        "|".join(rf"\Q{literal}\E" for literal in literals) or "(?!)"
    )


def _with_word_boundaries(pattern: str) -> str:
    return rf"(?<![\p{{LC}}\p{{N}}])(?:{pattern})(?![\p{{LC}}\p{{N}}])"


def _family_name_pattern(names: Sequence[str]) -> str:
    """Match a name after a title or given name. Cheap checks go first, as most positions fail."""
    after_title = rf"(?<=\b{_literal_alternation(TITLES)}\.? )(?!{_literal_alternation(TITLES)}\b)"
    after_given = rf"(?<=\p{{Ll}} )(?<=\b{_literal_alternation(names)} )"
    return rf"(?=\p{{Lu}})(?:{after_title}|{after_given}){_FAMILY_NAME}"


def _mention_pattern(names: Sequence[str]) -> str:
    email, iban, *numbers = _PII_PATTERNS.values()
    patterns = [
        email,
        iban,
        rf"(?=[\d(+])(?:{'|'.join(numbers)})",
        rf"(?=\p{{Lu}}){_literal_alternation(names)}",
        _family_name_pattern(names),
        rf"(?=\P{{ASCII}})[{_HAN_SURNAMES}]\p{{IsHan}}{{0,2}}?(?={_HAN_TITLES})",
    ]
    return "|".join(patterns)


def _document_mention_pattern(text: Column, names: Sequence[str]) -> Column:
    """Extend the mention pattern with the family names detected in this text."""
    family_names = array_distinct(
        extract_matches(text, _with_word_boundaries(_family_name_pattern(names)))
    )
    longest_first = sort_array(family_names, asc=False)
    pattern = concat_ws("|", lit(_mention_pattern(names)), longest_first)
    return format_string(_with_word_boundaries("%s"), pattern)


def _find_mentions(docs: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return each ``mention`` with its per-document index (``place``) and normalized entity."""
    text = doc_text()
    mention = col("mention")
    kind = col("kind")
    matches = posexplode(
        extract_matches(text, _document_mention_pattern(text, names))
    ).alias("place", "mention")
    format_cases = (
        when(mention.rlike(f"^(?:{pattern})$"), name)
        for name, pattern in _PII_PATTERNS.items()
    )
    fallback = when(mention.rlike(r"\d"), "phone").when(
        mention.isin(names), "given_name"
    )
    value = when(kind.isin(*_NUMERIC_KINDS), regexp_replace(mention, r"\D", ""))
    value = value.when(kind == "iban", lower(replace(mention, lit(" "))))
    return (
        docs.select(doc_key().alias("doc"), matches)
        .withColumn("kind", coalesce(*format_cases, fallback.otherwise("family_name")))
        .withColumn("value", value.otherwise(lower(mention)))
    )


def _fingerprint_entities(entities: DataFrame) -> bytes:
    checksums = entities.agg(
        *(bit_xor(xxhash64(lit(seed), *_ENTITY_KEY)) for seed in range(4))
    )
    return repr(tuple(checksums.first())).encode()


def _assign_surrogates(
    entities: DataFrame, key: bytes, given_names: GivenNames, max_draws: int
) -> DataFrame:
    """Assign each entity a unique ``surrogate``. On a collision, the smallest entity key wins."""
    name_mapping = _permute_given_names(given_names, key)
    is_given = col("kind") == "given_name"
    surrogate = col("surrogate")
    name_lookup = create_map(*map(lit, chain(*name_mapping.items()))).cast(
        "map<string, string>"
    )
    assigned = entities.filter(is_given).withColumn(
        "surrogate", name_lookup[col("value")]
    )
    pending = entities.filter(~is_given)
    stem = when(
        col("kind") == "family_name", regexp_replace("value", _GENDERED_ENDING, "")
    )
    for attempt in range(max_draws):
        if pending.isEmpty():
            break
        reserved = assigned.select("surrogate").union(entities.select("value"))
        seed = _hmac_seed(key, attempt, stem.otherwise(col("value")))
        accepted = materialize(
            pending.withColumn(
                "surrogate", explode(array(let(seed, _generate_surrogate)))
            )
            .filter(~surrogate.isin(*name_mapping))
            .join(reserved, "surrogate", "left_anti")
            .groupBy("surrogate")
            .agg(F.min(struct(*_ENTITY_KEY)).alias("entity"))
            .select("entity.*", "surrogate")
        )
        assigned = assigned.unionByName(accepted)
        pending = materialize(pending.join(accepted, _ENTITY_KEY, "left_anti"))
    tag = format_string(
        "[%s-%s]", "kind", _hmac_seed(key, max_draws, col("value")).substr(1, 32)
    )
    return assigned.unionByName(pending.withColumn("surrogate", tag))


def _permute_given_names(given_names: GivenNames, key: bytes) -> dict[str, str]:
    """Map each name to the next in a keyed cyclic permutation of its script and gender group."""
    successors = {}
    for names in given_names.values():
        unseen = {name.lower() for name in names} - successors.keys()
        if len(unseen) < 2:
            raise ValueError("each script and gender needs two given names of its own")
        cycle = sorted(
            unseen, key=lambda name: hmac.digest(key, name.encode(), "sha256")
        )
        successors |= zip(cycle, [*cycle[1:], cycle[0]])
    return successors


def _hmac_seed(key: bytes, attempt: int, value: Column) -> Column:
    """Return the hex HMAC-SHA256 of the attempt number, entity kind and ``value``."""
    block = hashlib.sha256(key).digest().ljust(64, b"\0")
    inner, outer = (lit(bytes(byte ^ pad for byte in block)) for pad in (0x36, 0x5C))
    message = concat_ws(":", lit(attempt), "kind", value).cast("binary")
    return sha2(concat(outer, unhex(sha2(concat(inner, message), 256))), 256)


def _random_below(bound: Column, seed: Column, pos: Column) -> Column:
    digits = substring(sha2(concat_ws(":", seed, pos), 256), 1, 12)
    return (conv(digits, 16, 10).cast("long") % bound).cast("int")


def _characters(text: Column) -> Column:
    return extract_matches(text, "(?s).")


def _generate_surrogate(seed: Column) -> Column:
    """Generate a value from ``seed`` with the same kind and format as the entity."""
    kind, value = col("kind"), col("value")
    top_level_domain = regexp_extract(value, r"\.[^.]+$", 0)
    gendered_ending = regexp_extract(value, _GENDERED_ENDING, 0)

    def apply_format_rules(candidate: Column) -> Column:
        def with_suffix(suffix: Column) -> Column:
            return concat(left(candidate, length(candidate) - length(suffix)), suffix)

        number = overlay(candidate, left(value, lit(1)), 1)
        payload = left(number, length(number) - 1)
        check_digit = pmod(_luhn_sum(value) - _luhn_sum(concat(payload, lit("0"))), 10)
        return (
            when(kind == "email", with_suffix(top_level_domain))
            .when(kind == "family_name", with_suffix(gendered_ending))
            .when(kind == "card", concat(payload, check_digit.cast("string")))
            .when(
                kind == "iban",
                _build_iban(left(value, lit(2)), substr(candidate, lit(5))),
            )
            .otherwise(number)
        )

    return when(kind == "ip", _randomize_octets(value, seed)).otherwise(
        let(_randomize_characters(value, seed), apply_format_rules)
    )


def _randomize_characters(value: Column, seed: Column) -> Column:
    def randomize(char: Column, pos: Column) -> Column:
        cases = (
            when(char.rlike(pattern), letters)
            for pattern, letters in _ALPHABETS.items()
        )
        return let(
            coalesce(*cases, char),
            lambda pool: substring(pool, _random_below(length(pool), seed, pos) + 1, 1),
        )

    return array_join(transform(_characters(value), randomize), "")


def _randomize_octets(address: Column, seed: Column) -> Column:
    def randomize(octet: Column, pos: Column) -> Column:
        range_idx = length(octet) - 1
        min_value = lit([1, 10, 100])[range_idx]
        range_size = lit([9, 90, 155])[range_idx]
        return (min_value + _random_below(range_size, seed, pos)).cast("string")

    return array_join(transform(split(address, r"\."), randomize), ".")


def _build_iban(country: Column, account: Column) -> Column:
    """Build an IBAN with ISO 13616 check digits, computed with letters mapped to 10-35."""

    def update_mod97(remainder: Column, char: Column) -> Column:
        return concat(remainder.cast("string"), conv(char, 36, 10)).cast("int") % 97

    rearranged = _characters(concat(account, country, lit("00")))
    check_digits = 98 - aggregate(rearranged, lit(0), update_mod97)
    return concat(country, lpad(check_digits.cast("string"), 2, "0"), account)


def _luhn_sum(digits: Column) -> Column:
    def apply_weight(digit: Column, pos: Column) -> Column:
        weighted = digit.cast("int") * (1 + pos % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = transform(_characters(reverse(digits)), apply_weight)
    return aggregate(terms, lit(0), lambda acc, term: acc + term)


def _format_surrogate() -> Column:
    """Apply the original mention's punctuation or capitalization to the entity's surrogate."""
    mention = col("mention")
    surrogate = col("surrogate")
    kind = col("kind")
    punctuated = zip_with(
        split(mention, r"[A-Z\d]"),
        _characters(upper(surrogate)),
        lambda separator, char: concat_ws("", separator, char),
    )
    capitalized = zip_with(
        _characters(mention),
        _characters(surrogate),
        lambda old, new: when(old.rlike(r"\p{Lu}"), upper(new)).otherwise(new),
    )
    return (
        when(surrogate.startswith("["), surrogate)
        .when(kind == "given_name", initcap(surrogate))
        .when(kind.isin(*_NUMERIC_KINDS, "iban"), array_join(punctuated, ""))
        .otherwise(array_join(capitalized, ""))
    )


def _collect_by_document(mentions: DataFrame) -> DataFrame:
    entity = struct("kind", _format_surrogate().alias("surrogate")).alias("entity")
    sorted_mentions = sort_array(collect_set(struct("place", entity)))
    return mentions.groupBy("doc").agg(sorted_mentions["entity"].alias("note"))

"""Pseudonymize personal data with realistic, keyed surrogates, using only built-in Spark functions.

Mentions are normalized to entities, each distinct entity in the corpus is assigned one surrogate, and the surrogate
is written back in the format of each mention. This preserves referential integrity across documents. A candidate
surrogate is rejected if it collides with a real value in the corpus or with another entity's surrogate.
"""

import hashlib
import hmac

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, monotonically_increasing_id

from cohortlake.errors import CheckFailed
from cohortlake.functions.expressions import (
    column_map,
    prevent_inlining,
    aliased_columns,
    quoted,
)
from cohortlake.llm.batches import temp_column_name
from cohortlake.llm.entities import (
    CONTACT_PATTERN,
    COUNTRY_CODE,
    GENDERED_ENDINGS,
    GIVEN_NAMES,
    WORD_END,
    WORD_START,
    GivenNames,
    flatten_given_names,
    normalize_mention,
    full_name_pattern,
    has_mention,
    classify_mention,
)
from cohortlake.operators.joins import anti_join, lookup_join, union_by_name
from cohortlake.operators.sizing import spread
from cohortlake.sources.scratch import materialize

_SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint>>"

# Inclusive code point range of some common letters in each uncased script.
_UNCASED_LETTERS = {
    "Arabic": (0x062A, 0x063A),
    "Devanagari": (0x0915, 0x0928),
    "Han": (0x4E00, 0x4E5F),
    "Hangul": (0xAC00, 0xAC5F),
    "Hebrew": (0x05D0, 0x05D9),
    "Hiragana": (0x304B, 0x3062),
    "Katakana": (0x30AB, 0x30C2),
    "Thai": (0x0E01, 0x0E23),
}
# Generated words alternate between these consonants and vowels. Other scripts fall back to Latin.
_SYLLABLES = {
    "Cyrillic": ("бвгдзклмнпрст", "аеиоу"),
    "Greek": ("βγδκλμνπρτ", "αεηιο"),
} | {
    script: ("".join(map(chr, range(first, last + 1))),) * 2
    for script, (first, last) in _UNCASED_LETTERS.items()
}
_LATIN_SYLLABLES = ("bcdfghklmnprstvz", "aeiou")

# Every pass after the first generates several candidates per entity. If collisions remain after the
# format-preserving passes, each further pass makes the surrogate one character longer.
_PROPOSALS = 8
_PASSES_IN_FORMAT = 3
_MAX_PASSES = 16


def _build_given_name_mapping(given_names: GivenNames, key: str) -> dict[str, str]:
    """Build a keyed cyclic permutation of each name group, so surrogates are unique and no name maps to itself."""
    names = flatten_given_names(given_names)
    if (
        len(set(names)) < len(names)
        or not "".join(names).isalpha()
        or min(map(len, given_names.values())) < 2
    ):
        raise ValueError(
            "Given names must be distinct words of letters, in groups of at least two."
        )
    mapping = {}
    for group in given_names.values():
        cycle = sorted(
            map(str.lower, group),
            key=lambda name: hmac.digest(key.encode(), name.encode(), "sha256"),
        )
        mapping |= zip(cycle, [*cycle[1:], cycle[0]])
    return mapping


def _draw(num_choices: int | str, position: str = "place") -> str:
    return f"CAST(pmod(xxhash64(seed, {position}), {num_choices}) AS INT)"


def _randomize_characters(template: str) -> str:
    """Build SQL that randomizes digits and letters, preserving each letter's script and all other characters."""

    def letter_sql(consonants: str, vowels: str) -> str:
        branches = (
            f"substr('{letters}', 1 + {_draw(len(letters))}, 1)"
            for letters in (consonants, vowels)
        )
        return f"IF(place % 2 = 0, {', '.join(branches)})"

    cases = " ".join(
        rf"WHEN sign RLIKE r'\p{{Is{name}}}' THEN {letter_sql(*pair)}"
        for name, pair in _SYLLABLES.items()
    )
    return rf"""array_join(transform(split({template}, ''), (sign, place) -> CASE
        WHEN sign RLIKE r'\p{{N}}' THEN CAST({_draw(10)} AS STRING) {cases}
        WHEN sign RLIKE r'\p{{L}}' THEN {letter_sql(*_LATIN_SYLLABLES)}
        ELSE sign END), '')"""


def _luhn_digit(digits: str) -> str:
    term = "IF(place % 2 = 0, translate(digit, '123456789', '246813579'), digit)"
    terms = f"transform(split(reverse({digits}), ''), (digit, place) -> CAST({term} AS INT))"
    return f"CAST(pmod(-aggregate({terms}, 0, (total, term) -> total + term), 10) AS STRING)"


def _iban_check_digits(country: str, account: str) -> str:
    step = "(rest * IF(sign <= '9', 10, 100) + CAST(conv(sign, 36, 10) AS INT)) % 97"
    remainder = f"aggregate(split(concat({account}, {country}, '00'), ''), 0, (rest, sign) -> {step})"
    return f"format_string('%02d', 98 - {remainder})"


def _ipv6_surrogate(preserve_format: bool) -> str:
    """Build SQL for IPv6 hextets, keeping the first one and, with ``preserve_format``, zero hextets and all widths."""
    min_value = "shiftleft(1, 4 * length(hextet) - 4)" if preserve_format else "4096"
    is_preserved = "place = 0 OR hextet = '0'" if preserve_format else "place = 0"
    random_hextet = f"lower(hex({min_value} + {_draw(f'15 * {min_value}')}))"
    return f"transform(split(entity, ':'), (hextet, place) -> IF({is_preserved}, hextet, {random_hextet}))"


def _generate_candidates(entities: DataFrame, key: str, pass_index: int) -> DataFrame:
    """Generate each entity's candidate surrogates for one pass, ranked by ``attempt``."""
    padding = max(pass_index + 1 - _PASSES_IN_FORMAT, 0)
    attempts = f"sequence({pass_index * _PROPOSALS}, {pass_index * _PROPOSALS + (_PROPOSALS - 1 if pass_index else 0)})"
    same_width = f"element_at(array(1 + {_draw(9)}, 10 + {_draw(90)}, 100 + {_draw(155)}), length(octet))"
    octets = f"transform(split(entity, '[.]'), (octet, place) -> {f'1 + {_draw(254)}' if padding else same_width})"
    # Preserve the card network, the IBAN country, the email top-level domain and a name's gendered ending.
    helper_columns = column_map(
        seed=f"sha2(concat('{key}', sha2(concat_ws('|', '{key}', kind, entity, attempt), 256)), 256)",
        ending=rf"regexp_extract(entity, IF(kind = 'email', r'[.][^.]+\z', r'(?<=..)(?:{GENDERED_ENDINGS})\z'), 0)",
    )
    stem = """CASE kind WHEN 'card' THEN substr(entity, 3) WHEN 'iban' THEN substr(entity, 5)
        ELSE left(entity, length(entity) - length(ending)) END"""
    surrogate = f"""CASE kind
        WHEN 'ip' THEN array_join({octets}, '.')
        WHEN 'ipv6' THEN array_join({_ipv6_surrogate(not padding)}, ':')
        WHEN 'iban' THEN concat(left(entity, 2), {_iban_check_digits("left(entity, 2)", "stem")}, stem)
        WHEN 'card' THEN concat(left(entity, 1), stem, {_luhn_digit("concat(left(entity, 1), stem)")})
        ELSE concat(stem, ending) END"""
    return (
        entities.withColumns(column_map(attempt=f"explode({attempts})"))
        .withColumns(helper_columns)
        .withColumns(
            column_map(
                stem=_randomize_characters(
                    f"concat(repeat(left(entity, 1), {padding}), {stem})"
                )
            )
        )
        .select(
            "kind",
            "entity",
            "attempt",
            *aliased_columns(surrogate=prevent_inlining(surrogate)),
        )
    )


def assign_surrogates(
    entities: DataFrame, secret: str, given_names: GivenNames = GIVEN_NAMES
) -> DataFrame:
    """Assign a unique ``surrogate`` to each distinct (``kind``, ``entity``) pair.

    The surrogate depends only on the entity and the secret, unless the first candidate collides. When several
    entities select the same unused surrogate, it is assigned to the smallest and the others retry in the next pass.
    """
    key = hashlib.sha256(secret.encode()).hexdigest()
    name_map = quoted(
        name
        for pair in _build_given_name_mapping(given_names, key).items()
        for name in pair
    )
    entities = materialize(entities.select("kind", "entity").distinct(), "entities")
    assigned = [
        entities.filter("kind = 'given_name'").withColumns(
            column_map(surrogate=f"map({name_map})[entity]")
        )
    ]
    pending = entities.filter("kind != 'given_name'")
    for pass_index in range(_MAX_PASSES):
        used = union_by_name(
            [
                entities.selectExpr("entity AS surrogate"),
                *(df.select("surrogate") for df in assigned),
            ]
        )
        candidates = anti_join(
            _generate_candidates(pending, key, pass_index), used, "surrogate"
        )
        selected = candidates.groupBy("kind", "entity").agg(
            *aliased_columns(surrogate="min_by(surrogate, attempt)")
        )
        resolved = selected.groupBy("surrogate").agg(
            *aliased_columns(winner="min(struct(kind, entity))")
        )
        assigned.append(
            materialize(resolved.select("winner.*", "surrogate"), "surrogates")
        )
        pending = materialize(
            anti_join(pending, assigned[-1], "kind", "entity"), "entities"
        )
        if pending.isEmpty():
            return union_by_name(assigned)
    raise CheckFailed(
        f"The corpus leaves too few unused values of the kind {pending.first().kind} for surrogates."
    )


def _fill_layout(template: str, pattern: str) -> str:
    """Build SQL that replaces each match of ``pattern`` in ``template`` with the surrogate's corresponding match."""
    separators = f"split({template}, r'{pattern}')"
    matches = f"regexp_extract_all(surrogate, r'{pattern}', 0)"
    return f"array_join(zip_with({separators}, {matches}, (gap, part) -> concat_ws('', gap, part)), '')"


def _format_like_mention() -> str:
    """Build SQL that applies the mention's country code, separators, zeros and capitalization to the surrogate."""
    digits = _fill_layout(f"regexp_replace(mention, r'{COUNTRY_CODE}', '')", r"\d")
    group_pattern = r"(?!0)\p{XDigit}+"
    same_group_count = f"regexp_count(mention, r'{group_pattern}') = regexp_count(surrogate, r'{group_pattern}')"
    address = (
        f"IF({same_group_count}, {_fill_layout('mention', group_pattern)}, surrogate)"
    )
    is_upper = r"substr(mention, place + 1, 1) RLIKE r'\p{Lu}'"
    return f"""CASE
        WHEN kind IN ('card', 'ssn', 'phone') THEN concat(regexp_extract(mention, r'{COUNTRY_CODE}', 0), {digits})
        WHEN kind IN ('ip', 'ipv6') THEN IF(mention = lower(mention), {address}, upper({address}))
        WHEN kind = 'iban' THEN upper({_fill_layout("mention", "[^ ]")})
        ELSE array_join(transform(split(surrogate, ''), (sign, place) -> IF({is_upper}, upper(sign), sign)), '')
        END"""


def _mention_pattern(text: str, given_names: GivenNames) -> str:
    """Build SQL for a per-text regex that matches contact data and each word of the full names in that text."""
    full_names = f"regexp_extract_all({text}, r'{full_name_pattern(given_names)}', 1)"
    words = (
        f"array_distinct(flatten(transform({full_names}, name -> split(name, ' '))))"
    )
    return rf"concat(r'{CONTACT_PATTERN}|(?=\p{{Lu}}){WORD_START}(?:', concat_ws('|', '(?!)', {words}), r'){WORD_END}')"


def _replace_mentions(
    texts: DataFrame, secret: str, given_names: GivenNames
) -> DataFrame:
    """Replace matches of ``pattern`` in ``text``. Return ``row_id``, the new ``text`` and its ``surrogates`` spans."""
    segments = "arrays_zip(split(text, pattern), regexp_extract_all(text, pattern, 0))"
    segments = texts.selectExpr("row_id", f"posexplode({segments})").select(
        "row_id", "pos", "col.*"
    )
    segments = (
        segments.toDF("row_id", "position", "before", "mention")
        .withColumns(
            column_map(
                kind=f"IF(mention IS NULL, NULL, {classify_mention('mention', given_names)})"
            )
        )
        .withColumns(column_map(entity=normalize_mention("mention", "kind")))
    )
    segments = materialize(segments, "mentions")
    mentions = segments.filter("mention IS NOT NULL")
    replaced = lookup_join(
        mentions, assign_surrogates(mentions, secret, given_names), "kind", "entity"
    )
    replaced = replaced.withColumns(column_map(surrogate=_format_like_mention()))
    segments = union_by_name(
        [replaced, segments.filter("mention IS NULL").withColumn("surrogate", lit(""))]
    )

    running_window = (
        "OVER (PARTITION BY row_id ORDER BY position ROWS UNBOUNDED PRECEDING)"
    )
    segments = segments.withColumns(
        column_map(end=f"sum(length(before) + length(surrogate)) {running_window}")
    )
    span = "struct(kind, end - length(surrogate) AS start, end)"
    segment = f"struct(position, concat(before, surrogate) AS text, {span} AS span)"
    sorted_segments = segments.groupBy("row_id").agg(
        *aliased_columns(pieces=f"sort_array(collect_list({segment}))")
    )
    spans = "filter(pieces.span, span -> span.kind IS NOT NULL)"
    return sorted_segments.select(
        "row_id", *aliased_columns(text="array_join(pieces.text, '')", surrogates=spans)
    )


def replace_personal_data(
    docs: DataFrame,
    secret: str,
    given_names: GivenNames = GIVEN_NAMES,
    *,
    spans: str | None = "surrogates",
) -> DataFrame:
    """Replace personal data in ``text`` with surrogates.

    If ``spans`` is set, it names an output column with each surrogate's ``kind``, ``start`` and ``end``.

    Covers email and IP addresses; phone, card, bank account and social security numbers; and names in Latin, Cyrillic
    or Greek script. A word that appears in a full name or after a title is treated as a name throughout that text.
    Given names are permuted within their group in ``given_names``. Card and account surrogates have valid check
    digits even if the originals did not.

    Null texts, empty texts and texts without personal data pass through unchanged and aren't shuffled. No id column
    is required, and duplicate rows are preserved. Anyone with access to ``secret``, or to the query plans and event
    logs that expose its digest, can test guesses of the original values.
    """
    row_id = temp_column_name()
    pattern = temp_column_name()
    spans_col = temp_column_name()
    text = "CAST(text AS STRING)"
    annotations = {
        "text": expr(text),
        row_id: monotonically_increasing_id(),
        pattern: expr(
            f"IF({has_mention(text, given_names)}, {_mention_pattern(text, given_names)}, NULL)"
        ),
        spans_col: expr(f"CAST(array() AS {_SPANS_TYPE})"),
    }
    # Materialize to keep the generated row ids stable.
    annotated = materialize(
        spread(docs, from_bytes=2**20).withColumns(annotations), "marked-documents"
    )
    pii_docs = annotated.filter(f"{pattern} IS NOT NULL")
    texts = pii_docs.selectExpr(f"{row_id} AS row_id", "text", f"{pattern} AS pattern")
    rewritten = _replace_mentions(texts, secret, given_names).toDF(
        row_id, "text", spans_col
    )
    result = annotated.filter(f"{pattern} IS NULL").unionByName(
        pii_docs.drop("text", spans_col).join(rewritten, row_id)
    )
    return (result.withColumn(spans, col(spans_col)) if spans else result).drop(
        row_id, pattern, spans_col
    )

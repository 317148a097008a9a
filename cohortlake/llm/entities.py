"""Java regular expressions for PII detection, and SQL expressions to classify and normalize mentions."""

from collections.abc import Iterable, Mapping, Sequence

# Common given names by gender and script. A surrogate is drawn from the same group.
GIVEN_NAMES = {
    ("female", "Latin"): (
        "Alice Ana Anna Barbara Camille Carmen Claire Elena Elizabeth Emily Emma Fatima Greta Hannah Isabel Jane "
        "Jennifer Julia Laura Linda Lucia Maria Marie Mary Olivia Patricia Priya Sarah Sofia Sophie Susan Ursula"
    ).split(),
    ("male", "Latin"): (
        "Ahmed Antonio Bob Carlos Charles Daniel David Diego George Hans Henry Jacques James John Joseph Juan "
        "Klaus Louis Luis Michael Miguel Mohammed Pablo Paul Peter Pierre Rahul Richard Robert Stefan Thomas William"
    ).split(),
    (
        "female",
        "Cyrillic",
    ): "Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна".split(),
    (
        "male",
        "Cyrillic",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей".split(),
    ("female", "Greek"): "Αγγελική Βασιλική Ελένη Κατερίνα Μαρία Σοφία".split(),
    ("male", "Greek"): "Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης".split(),
}
GivenNames = Mapping[tuple[str, str], Sequence[str]]

# Honorifics that mark the next capitalized word as a name.
TITLES = (
    "Dr",
    "Frau",
    "Herr",
    "Madame",
    "Mme",
    "Monsieur",
    "Mr",
    "Mrs",
    "Ms",
    "Mx",
    "Prof",
    "Sr",
    "Sra",
)
# Family name suffixes that indicate gender.
GENDERED_ENDINGS = "ова|ева|ина|ская|ов|ев|ин|ский|ου|ος|ης|ας|ska|ski|ová|dóttir|sson"

WORD_START = r"(?<![\p{L}\p{N}])"
WORD_END = r"(?![\p{L}\p{N}])"

# Country codes by IBAN length.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK|FI|NL",
    19: "SI",
    20: "AT|EE|LT|LU",
    21: "CH|HR|LI|LV",
    22: "BG|DE|GB|IE|RS",
    23: "AE|IL",
    24: "CZ|ES|RO|SA|SE|SK",
    25: "PT",
    26: "IS|TR",
    27: "FR|GR|IT|MC",
    28: "CY|HU|PL",
    29: "BR|UA",
    31: "MT",
}
# One- and two-digit calling codes are listed explicitly; all others have three digits. The codes are prefix-free.
COUNTRY_CODE = (
    r"^\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{1,3})"
)

# No part of an email address may mix cased and uncased letters, so a match stops at adjacent Chinese or Thai text.
_CASED, _UNCASED = r"\p{LC}\p{N}", r"\p{Lo}\p{M}"
_MAILBOX = rf"(?<![{_CASED}])[{_CASED}][{_CASED}\p{{M}}._%+-]{{0,63}}+|(?<![\p{{L}}\p{{M}}])\p{{Lo}}[{_UNCASED}._-]{{0,63}}+"
_HOST = rf"[{_CASED}\p{{M}}-]{{1,63}}+|[{_UNCASED}-]{{1,63}}+"
_EMAIL = (
    rf"(?:{_MAILBOX})@(?:(?:{_HOST})\.){{1,8}}(?:\p{{LC}}{{2,24}}|[{_UNCASED}]{{2,24}})"
)

# Match only global and local unicast addresses, to avoid false positives on timestamps and scoped names in code.
_HEXTET = r"\p{XDigit}{1,4}"
_IPV6 = (
    r"(?:[23]\p{XDigit}|[Ff][C-Ec-e])\p{XDigit}{2}"
    rf"(?:(?::{_HEXTET}){{7}}|(?::{_HEXTET}){{0,5}}:(?::{_HEXTET}){{1,6}})"
)
_IBAN_PATTERN = "|".join(
    rf"(?:{countries})\d\d(?: ?[A-Z\d]{{4}}){{{(length - 5) // 4}}} ?[A-Z\d]{{{(length - 5) % 4 + 1}}}"
    for length, countries in IBAN_COUNTRIES.items()
)
_CODE_PATTERNS = {
    "ipv6": _IPV6,
    "iban": rf"(?=....[A-Z ]{{0,13}}\d)(?:{_IBAN_PATTERN})",
}

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
# Listed in order of match precedence.
_NUMBER_PATTERNS = {
    "card": r"\d{14,19}|\d{4}(?: \d{4}){3}|\d{4}(?:-\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}",
    "ip": rf"{_OCTET}(?:\.{_OCTET}){{3}}",
    "ssn": r"\d{3}-\d{2}-\d{4}",
    "phone": r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+\d(?:[ ()-]{0,2}\d){7,14}",
}
_NAME_WORD = r"(?:\p{Lu}\x27|Ma?c)?\p{Lu}\p{Ll}{1,30}+(?:-\p{Lu}\p{Ll}{1,30}+)?"

_ANY_NUMBER = rf"(?=[\d+(])(?<![A-Za-z\d])(?<!\d\.)(?:{'|'.join(_NUMBER_PATTERNS.values())})(?![A-Za-z\d]|\.\d)"
_ANY_CODE = rf"(?=[23A-Zf](?:...:|[A-Z]\d\d))(?<![A-Za-z\d])(?:{'|'.join(_CODE_PATTERNS.values())})(?![A-Za-z\d])"
CONTACT_PATTERN = f"{_EMAIL}|{_ANY_NUMBER}|{_ANY_CODE}"

# Every match contains one of its pattern's prefilters. These start with a simple character, so they scan much faster.
_PREFILTER_PATTERNS = {
    "@": _EMAIL,
    r"\d[\d ().-]{5}": _ANY_NUMBER,
    r":\p{XDigit}{0,4}:": _ANY_CODE,
    r"[A-Z][A-Z]\d\d": _ANY_CODE,
}


def regex_alternation(words: Iterable[str]) -> str:
    return "(?:" + "|".join(words) + ")"


def flatten_given_names(given_names: GivenNames) -> list[str]:
    return [name for group in given_names.values() for name in group]


def full_name_pattern(given_names: GivenNames) -> str:
    """Build a regex for a name after a title, or given names and up to two family names. Group 1 excludes the title."""
    given = regex_alternation(flatten_given_names(given_names))
    title = rf"{regex_alternation(TITLES)}\.? "
    return (
        rf"(?=\p{{Lu}}\p{{L}}{{1,30}}+\.? \p{{Lu}}){WORD_START}(?:(?:{title}){{1,3}}+|(?={given} ))"
        rf"((?:{given} ){{0,3}}{_NAME_WORD}(?: (?!{title}){_NAME_WORD})?){WORD_END}"
    )


def has_mention(text: str, given_names: GivenNames) -> str:
    """Return a SQL predicate that checks whether ``text`` contains contact data or a full name."""
    contact_predicates = (
        f"{text} RLIKE r'{prefilter}' AND {text} RLIKE r'{pattern}'"
        for prefilter, pattern in _PREFILTER_PATTERNS.items()
    )
    return " OR ".join(
        [*contact_predicates, f"{text} RLIKE r'{full_name_pattern(given_names)}'"]
    )


def classify_mention(mention: str, given_names: GivenNames) -> str:
    """Return a SQL expression for the entity type of a detected mention."""
    patterns = {
        "email": _EMAIL,
        **_NUMBER_PATTERNS,
        **_CODE_PATTERNS,
        "given_name": regex_alternation(flatten_given_names(given_names)),
    }
    cases = " ".join(
        rf"WHEN {mention} RLIKE r'^(?:{pattern})\z' THEN '{entity_type}'"
        for entity_type, pattern in patterns.items()
    )
    return f"CASE {cases} ELSE 'family_name' END"


def normalize_mention(mention: str, entity_type: str) -> str:
    """Return a SQL expression for the canonical form shared by all mentions of an entity."""
    zero_hextets = (
        f"concat(':', repeat('0:', 8 - regexp_count({mention}, r'{_HEXTET}')))"
    )
    return rf"""CASE
        WHEN {entity_type} IN ('card', 'ssn', 'phone') THEN regexp_replace({mention}, r'{COUNTRY_CODE}|\D', '')
        WHEN {entity_type} IN ('ip', 'ipv6') THEN regexp_replace(replace(lower({mention}), '::', {zero_hextets}), r'\b0+\B', '')
        WHEN {entity_type} = 'iban' THEN lower(replace({mention}, ' ', ''))
        ELSE lower({mention}) END"""

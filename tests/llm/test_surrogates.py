import re
from ipaddress import ip_address
from itertools import product

import pytest

from cohortlake.llm.entities import GIVEN_NAMES, has_mention
from cohortlake.llm.queries import personal_data_surrogates
from cohortlake.llm.surrogates import assign_surrogates, replace_personal_data
from cohortlake.sources.folder import create_local_df
from tests.llm.corpora import sort_rows, documents, numbered, read_rows

# The secret and all names, addresses and numbers in this file are synthetic test data.
SECRET = "test-secret"
TEXTS = {
    "formats": "é🦜 jo.34@mail7.example.com, +1 (017) 555-7713; 97.5.117.173. 4111 1111 1111 1111 or 123-45-6789!",
    "respelt": "JO.34@MAIL7.EXAMPLE.COM 017-555-7713 97.5.117.173 4111111111111111 +49 30 1234567",
    "people": "Maria Kowalska met Dr. John O'Neil. Later Ms. Kowalska thanked John, and Maria left Marianne.",
    "double": "Carmen García López wrote.",
    "scripts": "Ольга Петрова, Иван Петров, Ελένη Παπαδοπούλου, почта@пример.рф",
    "clean": "Maria sings. Version 1.2.3.4.5 of 2024-01-15 costs 0.1234567890123456 at 300.1.1.1, Public License",
    "accounts": "IBAN:DE89 3704 0044 0532 0130 00, DE89370400440532013000 or GB29 NWBK 6016 1331 9268 19 TODAY",
    "networks": "[2001:db8::7a:1]:80 2001:0DB8:0000:0000:0000:0000:007A:0001 fe80::1 10.2.3.44 010.002.003.044",
    "calls": "+49 30 1234567, +49301234567, +353 1 2345678, +35312345678",
    "unspaced": "字" * 70
    + "请联系12345@example.com获取。用户@例子.中国 josé@example.org",
    "lookalikes": "At 2024:10:30 std::vector, face::add and BE10 THIS THAT WITH or DE89 3704 are no personal data.",
    "long": "word " * 100_000 + "a@b.org " * 2_000,
    "empty": "",
    "null": None,
}


@pytest.fixture(scope="module")
def results(spark):
    return dict(
        zip(
            TEXTS,
            replace_personal_data(numbered(spark, TEXTS.values()), SECRET)
            .orderBy("doc_id")
            .collect(),
        )
    )


def _extract_surrogates(row) -> list[str]:
    return [row.text[span.start : span.end] for span in row.surrogates]


def _format_mask(text: str) -> str:
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub("[0-9]", "9", text)))


def _extract_digits(text: str) -> str:
    return re.sub(r"\D", "", text)


def test_detects_each_pii_format_in_isolation(spark):
    pii_samples = [
        "a@b.io",
        "1.1.1.1",
        "+1 (2) 3-4-5-6-7-8",
        "(017) 555.7713",
        "123-45-6789",
        "3782 822463 10005",
    ]
    pii_samples += [
        "feab::c",
        "2001:a:b:c:d:e:f:a",
        "RO49 AAAA 1B31 A0B5 C3D4 E0F0",
        "Mr. Li",
    ]
    detected_df = numbered(
        spark, [*pii_samples, TEXTS["clean"], TEXTS["lookalikes"]]
    ).where(has_mention("text", GIVEN_NAMES))
    assert sorted(row.text for row in detected_df.collect()) == sorted(pii_samples)


def test_surrogates_preserve_entity_format(results):
    row = results["formats"]
    email, phone, address, card, _ = _extract_surrogates(row)
    assert [span.kind for span in row.surrogates] == [
        "email",
        "phone",
        "ip",
        "card",
        "ssn",
    ]
    assert _format_mask(row.text) == _format_mask(TEXTS["formats"])
    assert not any(
        surrogate in TEXTS["formats"] for surrogate in _extract_surrogates(row)
    )
    assert (
        email.endswith(".com")
        and phone.startswith("+1 (")
        and max(map(int, address.split("."))) < 256
    )
    luhn_terms = (
        int(digit) * (2 - position % 2)
        for position, digit in enumerate(_extract_digits(card))
    )
    assert (
        card[0] == "4" and sum(sum(divmod(term, 10)) for term in luhn_terms) % 10 == 0
    )


def test_surrogates_are_consistent_across_formats_and_documents(results):
    email, phone, address, card, _ = _extract_surrogates(results["formats"])
    variants = _extract_surrogates(results["respelt"])
    assert [variants[0], *variants[2:4]] == [
        email.upper(),
        address,
        _extract_digits(card),
    ]
    assert _extract_digits(variants[1]) == _extract_digits(phone)[1:]
    assert variants[4].startswith("+49 ") and _format_mask(
        results["respelt"].text
    ) == _format_mask(TEXTS["respelt"])


def test_iban_surrogates_preserve_country_and_have_valid_check_digits(results):
    spaced, compact, british = _extract_surrogates(results["accounts"])
    assert (
        _format_mask(results["accounts"].text) == _format_mask(TEXTS["accounts"])
        and compact not in TEXTS["accounts"]
    )
    assert spaced.replace(" ", "") == compact and (compact[:2], british[:2]) == (
        "DE",
        "GB",
    )
    for iban in (compact, british.replace(" ", "")):
        assert (
            int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
        )


def test_equivalent_ip_notations_map_to_same_address(results):
    compressed, exploded, link_local, unpadded, padded = _extract_surrogates(
        results["networks"]
    )
    assert (
        ip_address(compressed) == ip_address(exploded) != ip_address("2001:db8::7a:1")
    )
    assert (compressed, exploded) == (
        ip_address(compressed).compressed,
        ip_address(compressed).exploded.upper(),
    )
    assert ip_address(link_local).is_link_local and link_local != "fe80::1"
    assert (
        padded == ".".join(octet.zfill(3) for octet in unpadded.split("."))
        and unpadded != "10.2.3.44"
    )


def test_detects_calling_code_without_separator(results):
    german, german_compact, irish, irish_compact = _extract_surrogates(results["calls"])
    assert (german.replace(" ", ""), irish.replace(" ", "")) == (
        german_compact,
        irish_compact,
    )
    assert (
        german.startswith("+49 ")
        and irish.startswith("+353 ")
        and german not in TEXTS["calls"]
    )


def test_replaces_emails_in_text_without_spaces(results):
    latin, chinese, accented = _extract_surrogates(results["unspaced"])
    assert (
        results["unspaced"].text
        == "字" * 70 + f"请联系{latin}获取。{chinese} {accented}"
    )
    assert re.fullmatch(
        r"\d{5}@[a-z]{7}\.com [一-鿿]{2}@[一-鿿]{2}\.中国", f"{latin} {chinese}"
    )
    assert not any(
        surrogate in TEXTS["unspaced"] for surrogate in (latin, chinese, accented)
    )


def test_name_surrogates_preserve_gender_and_coreference(results):
    female_name, female_surname, male_name, male_surname = _extract_surrogates(
        results["people"]
    )[:4]
    assert results["people"].text == (
        f"{female_name} {female_surname} met Dr. {male_name} {male_surname}. Later Ms. {female_surname} thanked {male_name}, and {female_name} left Marianne."
    )
    assert (
        female_name in GIVEN_NAMES["female", "Latin"]
        and male_name in GIVEN_NAMES["male", "Latin"]
        and female_surname.endswith("ska")
    )
    assert not {female_name, female_surname, male_name, male_surname} & {
        "Maria",
        "Kowalska",
        "John",
        "O'Neil",
    }
    assert [span.kind for span in results["double"].surrogates] == [
        "given_name",
        "family_name",
        "family_name",
    ]


def test_name_and_email_surrogates_preserve_script(results):
    (
        female_name,
        female_surname,
        male_name,
        male_surname,
        greek_name,
        greek_surname,
        email,
    ) = _extract_surrogates(results["scripts"])
    assert (
        female_name in GIVEN_NAMES["female", "Cyrillic"]
        and male_name in GIVEN_NAMES["male", "Cyrillic"]
    )
    assert greek_name in GIVEN_NAMES["female", "Greek"] and re.fullmatch(
        "[Α-Ω][α-ω]+ου", greek_surname
    )
    assert re.fullmatch(
        "[А-Я][а-я]{3}ова [А-Я][а-я]{3}ов [а-я]{5}@[а-я]{6}.рф",
        f"{female_surname} {male_surname} {email}",
    )


def test_preserves_text_without_pii_and_fully_scans_long_text(results):
    for name in ("clean", "lookalikes", "empty", "null"):
        assert (results[name].text, results[name].surrogates) == (TEXTS[name], [])
    assert (
        len(results["long"].surrogates) == 2_000
        and "a@b.org" not in results["long"].text
    )


def test_replacement_is_deterministic_per_secret_and_preserves_rows(spark, results):
    rows = [
        (None, TEXTS["formats"], "x"),
        (1, TEXTS["formats"], "y"),
        (1, TEXTS["formats"], "y"),
    ]
    docs_df = documents(spark, rows, "surrogates string").repartition(3)
    actual = replace_personal_data(docs_df, SECRET, spans=None).collect()
    assert sort_rows(actual) == sort_rows(
        (doc_id, results["formats"].text, passthrough)
        for doc_id, _, passthrough in rows
    )
    assert not set(
        _extract_surrogates(replace_personal_data(docs_df, "another").first())
    ) & set(_extract_surrogates(results["formats"]))


def test_surrogates_are_unique_and_disjoint_from_inputs_in_dense_value_spaces(spark):
    addresses = [("ip", ".".join(octets)) for octets in product("1234567", repeat=4)]
    addresses += [("ipv6", f"fe80:0:0:0:0:0:0:{host:x}") for host in range(16)]
    emails = [
        ("email", f"{user}@{host}.org")
        for user, host in product("0123456789", repeat=2)
    ]
    assigned = assign_surrogates(
        create_local_df(spark, addresses + emails, "kind string, entity string"), SECRET
    ).collect()
    assert sort_rows(row[:2] for row in assigned) == sort_rows(addresses + emails)
    assert len(
        {row.surrogate for row in assigned} - {row.entity for row in assigned}
    ) == len(assigned)


def test_query_replaces_all_pii_and_preserves_other_text_without_python_udfs(
    spark, sample_dirs
):
    pii_pattern = (
        r"[\w.]+@[\w.]+\w|\+1 \(\d{3}\) \d{3}-\d{4}|\b\d{16}\b|\b\d+\.\d+\.\d+\.\d+"
    )
    texts = dict(read_rows(sample_dirs[0.01], "documents", "doc_id", "text"))
    result_df = personal_data_surrogates(spark, sample_dirs[0.01])
    rows = result_df.collect()
    assert len(rows) == len(texts) and sum(row.n_surrogates for row in rows) > 50
    for row in rows:
        assert re.split(pii_pattern, row.text) == re.split(
            pii_pattern, texts[row.doc_id]
        )
        assert not any(
            original in row.text
            for original in re.findall(pii_pattern, texts[row.doc_id])
        )
    assert not re.search(
        "Python|Arrow|Pandas", result_df._jdf.queryExecution().executedPlan().toString()
    )

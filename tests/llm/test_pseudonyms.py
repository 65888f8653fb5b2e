"""All private values here are made up for the tests."""

import re
import time

from crmlens.llm.pseudonyms import FeistelPermutation, Pseudonymiser, iban_check, luhn_digit, pseudonymise

KEY = b"a key for tests"
CARD = "453201511283036" + luhn_digit("453201511283036")
IBAN = "DE" + iban_check("DE", "370400440532013000") + "370400440532013000"
TEXT = (
    f"Pay {CARD} or {IBAN}, born 1984-02-29 and 31.12.1999, 12/31/1999, at 10.20.255.7, 078-05-1120.\n"
    f'Call +1 (536) 555-0362 33.244.109.139 or Ann.Lee7@mail1.example.com; token = "0a1b2c3d4e5f" 1234567812345678 {CARD}'
)


def test_permutation_is_one_to_one_and_reversible():
    permutation = FeistelPermutation(KEY)
    for size in (1, 2, 3, 10, 97, 1000):
        images = [permutation.forward(k, size, "x") for k in range(size)]
        assert sorted(images) == list(range(size))
        assert [permutation.back(v, size, "x") for v in images] == list(range(size))


def test_formats_stay_and_values_go():
    new, found = Pseudonymiser(KEY).text(TEXT)
    assert [k for k, _, _ in found] == "card iban date date date address social phone address mail secret card".split()
    assert len(new) == len(TEXT) and re.sub(r"[^\W_]", "x", new) == re.sub(r"[^\W_]", "x", TEXT)
    for _, start, end in found:
        assert new[start:end] != TEXT[start:end]
    cards = [new[s:e] for k, s, e in found if k == "card"]
    assert cards[0] == cards[1] and luhn_digit(cards[0][:-1]) == cards[0][-1]
    assert "1234567812345678" in new or luhn_digit("123456781234567") == "8"
    assert Pseudonymiser(KEY, reverse=True).text(new)[0] == TEXT


def test_odd_rows(spark):
    rows = [(1, None, "a"), (2, "", "b"), (None, TEXT, "c"), (3, TEXT, None), (3, "x " * 50_000 + CARD, "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, found string")
    got = pseudonymise(docs, KEY)
    assert got.schema == docs.schema
    texts = {r.found: r.text for r in got.collect()}
    assert texts["a"] is None and texts["b"] == "" and texts["c"] == texts[None] != TEXT and CARD not in texts["d"]
    assert pseudonymise(got, KEY, reverse=True).exceptAll(docs).count() == 0
    assert pseudonymise(docs.limit(0), KEY, found_col="spans").count() == 0


def _replaced(value: str, after: str = "") -> list[tuple[str, str]]:
    text = f"Noted: {value}{after} and so on"
    new, found = Pseudonymiser(KEY).text(text)
    assert Pseudonymiser(KEY, reverse=True).text(new) == (text, found) and len(new) == len(text)
    assert all(new[s:e] != text[s:e] for _, s, e in found)
    return [(kind, text[s:e]) for kind, s, e in found]


def test_national_phone_numbers():
    for phone in (
        "555-867-5309", "555.867.5309", "555 867 5309", "1-555-867-5309", "06 12 34 56 78", "06.12.34.56.78", "0612345678",
        "020 7946 0958", "07911 123456", "030/12345678", "0412 345 678", "044 668 18 00",
    ):
        assert _replaced(phone) == [("phone", phone)]
    assert _replaced("1609459200") == _replaced("0.123456789") == _replaced("12 345") == []


def test_account_numbers_before_short_words_and_numbers():
    for country, account in (("ES", "21000418450200051332"), ("AT", "1904300234573201"), ("BE", "539007547034"), ("PL", "109010140000071219812874")):
        plain = country + iban_check(country, account) + account
        spaced = " ".join(plain[k : k + 4] for k in range(0, len(plain), 4))
        for value in (plain, spaced):
            assert _replaced(value, " EUR") == _replaced(value, " 2021") == _replaced(value) == [("iban", value)]
        assert _replaced(spaced, f" {CARD}") == [("iban", spaced), ("card", CARD)]


def test_dates_of_all_orders_and_widths():
    for day in ("3/7/2021", "2024/01/05", "2024.1.5", "7/31/2021", "31-12-1999", "5.11.2020"):
        assert _replaced(day) == [("date", day)]
    assert _replaced("45/45/2021") == []


def test_secrets_are_replaced_whole_and_words_are_left_alone():
    for secret in ("P@ssw0rd!123", "hunter2!xyz99", "sk-Ab12_cd/34+ef=="):
        for text in (f"password: {secret}", f"password={secret}, and", f'"api_key": "{secret}"', f"The token: {secret}."):
            new, found = Pseudonymiser(KEY).text(text)
            assert [(k, text[s:e]) for k, s, e in found] == [("secret", secret)], text
            assert Pseudonymiser(KEY, reverse=True).text(new)[0] == text
    for text in ("The secret: Patience is all", "Secret: well-known things", "a token: nothing else"):
        assert Pseudonymiser(KEY).text(text) == (text, [])


def test_a_date_has_one_pseudonym_however_written():
    def other(text):
        return [int(n) for n in re.findall(r"\d+", Pseudonymiser(KEY).text(text)[0])]

    for day, month in ((3, 7), (11, 12), (25, 1), (9, 10)):
        year, m, d = other(f"2021-{month:02}-{day:02}")
        assert [d, m, year] == other(f"{day}/{month}/2021") == other(f"{day:02}.{month:02}.2021")


def test_long_runs_beside_a_mail_address_take_linear_time():
    start = time.process_time()
    text = "a" * 300_000 + " ann@example.com " + "b." * 100_000
    assert [k for k, _, _ in Pseudonymiser(KEY).text(text)[1]] == ["mail"]
    assert time.process_time() - start < 5

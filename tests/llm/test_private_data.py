"""Personal data next to other numbers, and access keys in any case."""

from __future__ import annotations

import datetime as dt
import ipaddress
import re

from rallyline.llm import pseudonyms


def replaced(spark, texts: list[str]) -> list[str]:
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.text for r in sorted(pseudonyms.pseudonymise(docs, "k").collect())]


def test_keys_in_any_case(spark):
    key = "9233a8" + "0b1c2d3e4f" * 3  # made up for the test
    texts = [f'token = "{key}"', f'TOKEN = "{key.upper()}"', f"Secret: {key[:9].upper()}{key[9:]}"]
    small, capital, mixed = replaced(spark, texts)
    assert key not in small and capital == f'TOKEN = "{small[9:-1].upper()}"'
    shape = lambda t: re.sub("[A-F]", "A", re.sub("[a-f]", "a", re.sub("[0-9]", "0", t)))
    assert mixed != texts[2] and shape(mixed[8:]) == shape(texts[2][8:])


def test_cards_next_to_other_numbers(spark):
    # Invented card numbers.
    card, spaced = "4845168114407329", "4845 1681 1440 7329"
    around = ["{}", "{} 123", "{} 12 apples", "2 {}", "1234 {}", "{} 078-05-1120", "{}-123", "{} {}"]
    texts = [a.replace("{}", c) for c in (card, spaced) for a in around]
    out = replaced(spark, texts)
    for c, new in ((card, out[0]), (spaced, out[len(around)])):
        assert new != c
        for a, t, o in zip(around * 2, texts, out):
            if c in t and "078" not in a:
                assert o == a.replace("{}", new)
    assert not any("078-05-1120" in o or c in o for o in out for c in (card, spaced))


def test_dates_in_other_layouts(spark):
    # Made-up dates; the same day in every layout, then a day that slashes can only give day first, and days that never were.
    same = ["1984-02-11", "02/11/1984", "11.02.1984", "11 February 1984", "February 11, 1984"]
    never = ["02/30/1984", "31.04.1984", "30 February 1984"]
    *new, other = replaced(spark, [f"on {d}." for d in same] + ["on 29/02/1984."])
    formats = ["%Y-%m-%d", "%m/%d/%Y", "%d.%m.%Y", "%d %B %Y", "%B %d, %Y"]
    assert len({dt.datetime.strptime(t[3:-1], f) for t, f in zip(new, formats)}) == 1 and "1984-02-11" not in new[0]
    assert dt.datetime.strptime(other[3:-1], "%d/%m/%Y") and "29/02/1984" not in other
    assert replaced(spark, never) == never


def remainder(account: str) -> int:
    plain = account.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97


def test_bank_accounts(spark):
    # Account numbers from public examples of the format, the last one with a wrong check digit.
    texts = ["DE89 3704 0044 0532 0130 00", "DE89370400440532013000", "GB82 WEST 1234 5698 7654 32", "DE88 3704 0044 0532 0130 00"]
    spaced, plain, british, wrong = replaced(spark, texts)
    assert spaced != texts[0] and spaced.replace(" ", "") == plain and wrong == texts[3]
    for old, new in ((texts[0], spaced), (texts[2], british)):
        assert old != new and remainder(new) == 1 and new[:2] == old[:2]
        assert re.sub("[A-Z]", "A", re.sub("[0-9]", "0", new)) == re.sub("[A-Z]", "A", re.sub("[0-9]", "0", old))


def test_long_network_addresses(spark):
    # Addresses from the range for documentation.
    texts = ["2001:db8::8a2e:370:7334", "2001:0db8:0:0:0:8a2e:0370:7334", "2001:DB8::8A2E:370:7334"]
    others = ["12:30:45", "00:1b:44:11:3a:b7", "std::face::add", "ab::cd", "1:2:3:4:5:6:7:8:9"]
    new = replaced(spark, [f"from {t}, port 1" for t in texts])
    for old, text in zip(texts, new):
        address = text[5:-8]
        assert ipaddress.ip_address(address) != ipaddress.ip_address(old) and [len(g) for g in address.split(":")] == [len(g) for g in old.split(":")]
    assert new[2] == "from " + new[0][5:-8].upper() + ", port 1" and replaced(spark, others) == others

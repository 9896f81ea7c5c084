"""Spans of the fixed patterns against plain regular expressions, and very long stretches without blanks."""

import random
import re

from fibrelift.llm.personal_data import _IDENTIFIER, base_spans
from fibrelift.llm.spans import byte_places, touching

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")


def test_addresses_equal_plain_patterns():
    pick = random.Random(3)
    for _ in range(20000):  # texts made up of the characters that matter
        text = "".join(pick.choices("ab1.%@- ", k=pick.randrange(18)))
        assert [s for k, *s in base_spans(text) if k == "email"] == [[*m.span()] for m in EMAIL.finditer(text)], text
        text = "".join(pick.choices("12..x", k=pick.randrange(24)))
        small = [[*m.span()] for m in IP.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]
        assert [s for k, *s in base_spans(text) if k == "ip"] == small, text


def test_a_very_long_word_is_read_once():
    text = "a" * 3_000_000 + " " + "1" * 3_000_000 + " someone@example.org"  # a made-up address
    assert [k for k, _, _ in base_spans(text)] == ["email"]


def test_addresses_may_have_very_many_digits():
    zeros = "0" * 5000
    address = f"10.{zeros}7.1.{zeros}255"
    assert base_spans(f"at {address} now") == [("ip", 3, 3 + len(address))]
    assert base_spans(f"at 10.{zeros}.1.{zeros}256 and 1{zeros}.1.1.1") == []


def test_fixed_patterns_equal_plain_ones():
    luhn = lambda d: sum((2 * int(c) - 9 * (int(c) > 4)) if i % 2 else int(c) for i, c in enumerate(reversed(d))) % 10 == 0
    pick = random.Random(9)
    for _ in range(20000):  # made-up numbers
        text = "".join(pick.choices(["0", "4", "9", " ", "-", "+", "(", ".", "x", "49 30 1", "4000 0000 0000 0002"], k=pick.randrange(20)))
        digits = lambda m: re.sub("[^0-9]", "", m[0])
        cards = [[*m.span()] for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 16 <= len(digits(m)) <= 19 and luhn(digits(m))]
        phones = [[*m.span()] for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 8 <= len(digits(m)) <= 15]
        assert [[s for k, *s in base_spans(text) if k == kind] for kind in ("card", "phone")] == [cards, phones], text


def test_identifiers_have_any_length():
    for name in ("AB1234", "0x" + "52fA" * 10, "a1" * 1_000_000):  # made-up identifiers
        assert [m[0] for m in _IDENTIFIER.finditer(f"wallet address {name}, please")] == [name]
    assert not _IDENTIFIER.search("a" * 3_000_000 + " " + "1" * 3_000_000 + "@")


def test_touching_and_byte_places():
    near = touching([(5, 9), (1, 20), (30, 31)])
    assert [near(0, 1), near(0, 2), near(19, 20), near(20, 30), near(25, 31)] == [False, True, True, False, True]
    assert not touching([])(0, 5)
    assert byte_places("aé€b", [3, 0, 2]) == {0: 0, 2: 3, 3: 6}

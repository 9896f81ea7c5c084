"""Secrets in source code and settings. All credentials here are made up for the test."""

import random
import re
import time

import pytest

from fibrelift.llm.secrets import find_spans


def literals(text):
    return [text[a:b] for _, a, b in find_spans(text)[1]]


@pytest.mark.parametrize("text, secret", [
    ("x_" * 60 + "private_key = 'abc9X-77aaZZt1'", "abc9X-77aaZZt1"),
    (r'private_key = "ab\"c9X-77aaZZt1"', r'ab\"c9X-77aaZZt1'),
    (r"private_key = 'ab\'c9X-77aaZZt1'", r"ab\'c9X-77aaZZt1"),
    ('private_key = "abc9X-77aaZZt1\\"\nnext = 1', "abc9X-77aaZZt1\\"),
    ('signing_key: str = "abc9X-77aaZZt1"', "abc9X-77aaZZt1"),
])
def test_literals_of_sensitive_names(text, secret):
    assert literals(text) == [secret]


def test_fixed_patterns_equal_plain_ones():
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    pick = random.Random(12)
    parts = ["password", "Token", "api_key", "apikey", "=", ": ", " ", '"', "'", "AKIA", "ABCDEFGH12345678", "abcdef0123456789", "a1", "Z", "é", "\n"]
    for _ in range(20000):
        text = "".join(pick.choices(parts, k=pick.randrange(14)))
        want = [("assign", *m.span()) for m in assign.finditer(text) if len(m[2]) >= 6]
        want += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        want += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        assert find_spans(text)[0] == want, text


def test_long_texts_are_read_once():
    start = time.monotonic()
    for text in ("a_" * 500_000 + "=", "key = " + '"' + "\\" * 999_999, "a: b " * 200_000, "x='" * 300_000):
        find_spans(text)
    assert time.monotonic() - start < 60

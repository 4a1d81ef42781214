"""Text functions that need no session, against brute force and public libraries."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from berthwise.llm import hashing, main_text, near_duplicates, packing, personal_data

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD_TEXTS = ["", " ", "\n\n", "one", "Two  words\t", "a a a a a a a", "é ß 漢字 😀 ½ x²", "<|endoftext|>a<|endoftext|>", "I'll  we've ", "x" * 3000]


def random_texts(alphabet: str, count: int, longest: int) -> list[str]:
    """Made-up texts of random characters."""
    draw = random.Random(7)
    return ["".join(draw.choices(alphabet, k=draw.randint(0, longest))) for _ in range(count)]


def plain_shingles(text: str) -> set[tuple[str, ...]]:
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text)]
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_shingle_sets_have_the_right_size():
    for text in ODD_TEXTS + random_texts("aAbB \n", 500, 200):
        assert len(hashing.shingle_set(text)) == len(plain_shingles(text))
    assert len(hashing.shingle_set(None)) == 0


def test_registers_estimate_similarity():
    draw = np.random.default_rng(3)
    for shared in (0, 500, 800, 1000):
        pool = draw.integers(0, 2**63, 3000).astype(np.uint64) * np.uint64(2)
        left, right = np.unique(pool[:1000]), np.unique(pool[1000 - shared : 2000 - shared])
        agreeing = (near_duplicates.registers(left) == near_duplicates.registers(right)).mean()
        assert abs(agreeing - shared / (2000 - shared)) < 0.2


PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m, d: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m, d: all(int(p) <= 255 for p in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m, d: 16 <= len(d) <= 19 and personal_data.passes_luhn(d)),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m, d: 8 <= len(d) <= 15),
}


def test_personal_data_equals_plain_patterns():
    """Made-up characters that often look like addresses and numbers."""
    for text in random_texts("ab@@..-+1234567890  ()%_", 8000, 80) + random_texts("0123456789 -", 4000, 60):
        found = personal_data.find_spans(text)
        for kind, (pattern, valid) in PLAIN.items():
            expected = [m.span() for m in re.finditer(pattern, text) if valid(m[0], re.sub(r"\D", "", m[0]))]
            assert found[kind] == expected, (kind, text)


def test_accounts_and_uris_are_found_and_masked():
    """The account number and the addresses are made up."""
    text = "IBAN: GB82 WEST 1234 5698 7654 32, see mailto:ann@mail.example or http://u:p@host.example/x and http://host.example"
    assert personal_data.mask(text) == "IBAN: <account>, see <uri> or <uri> and http://host.example"
    assert personal_data.mask(None) is None


def test_main_text_keeps_the_article_only():
    """A made-up page."""
    page = """<html><head><title>T</title><style>p{}</style></head><body><header>Site</header><nav><a href=1>Home</a></nav>
    <div class="cookie-notice">We use cookies for the site and all of it is for you to accept or not.</div>
    <article><h1>Head &amp; line</h1><p>A first   paragraph<br>that goes on for long enough to be judged by the words that are in it.<p>Yes.</p>
    <div class="comments"><p>Nice post, I like it and all of the things that are in it, thank you for the post.</p></div></article>
    <form>Name <input></form><script>var a = "<p>no</p>";</script><footer>&copy; Site</footer></body></html>"""
    assert main_text.main_text(page) == (
        "Head & line\n\nA first paragraph that goes on for long enough to be judged by the words that are in it.\n\nYes."
    )
    assert main_text.main_text(None) == main_text.main_text("<nav>Home</nav>") == ""


STORY = "A paragraph that goes on for long enough to be judged by the words that are in it."


@pytest.mark.parametrize("page", [
    "<div class='layout has-sidebar'><article><p>{}</p></article></div>",
    "<div class='elementor-widget'><p>{}</p></div>",
    "<div class='widget'><main><p>{}</p></main></div><div class='comments'><article>I like it.</article></div>",
    "<main><div class='widget'><article><p>{}</p></article></div></main>",
    "<form id='page'><nav>Home</nav><article><p>{}</p></article></form>",
    "<article><p><a href=1>{}</a></p><ul><li><a href=2>More</a></li></ul><p><a href=3>One</a> | <a href=4>Two</a></p></article>",
])
def test_main_text_survives_names_and_links_around_it(page):
    """Made-up pages whose article lies in oddly named elements or in a link."""
    assert main_text.main_text(page.format(STORY)) == STORY


def test_main_text_leaves_out_what_stands_beside():
    """A made-up page with comments and teasers that are articles themselves."""
    for name in ("cookie-notice", "post-comments", "ad-300x250", "related-posts", "sidebar"):
        page = f"<p>{STORY}</p><div class='{name}'><article class='comment'><p>No. {STORY}</p></article></div>"
        assert main_text.main_text(page) == STORY


def test_boundaries_have_least_padding():
    from itertools import combinations

    draw = np.random.default_rng(5)
    for _ in range(30):
        counts = np.append(0, draw.integers(0, 5, 9))
        counts[9] = 1
        lengths = np.flatnonzero(counts)

        def padding(bounds):
            return sum(counts[n] * (min(b for b in bounds if b >= n) - n) for n in lengths)

        best = min(padding((*inner, 9)) for k in range(3) for inner in combinations(lengths[:-1].tolist(), k))
        found = packing.optimal_boundaries(counts, 3)
        assert len(found) <= 3 and padding(found) == best

"""Text operators on one thread: brute force, round trips and made-up pages."""

import os
import random
import time

import numpy as np
import pytest
import tokenizers
import xxhash

from procurelake.llm import bpe, html_text, simhash


def plain_fingerprint(text: str, size: int = 3) -> int:
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text).split()
    grams = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", ["", "One", "one TWO", "a b c d e", "x " * 700, "É é É", "a b c a b c a b c"])
def test_fingerprint_counts_every_shingle(text):
    assert simhash.fingerprint(text) & (1 << 64) - 1 == plain_fingerprint(text)
    assert simhash.fingerprint(None) == 0


def test_joined_parts_equal_the_encoding_of_the_whole():
    codec, rng = bpe.codec(bpe.rank_file()), random.Random(5)
    pieces = ["a", "the", "ing", " ", "  ", "'s", "'", "99", "\n", "é", "漢", "🙂", "!!", "re", "aaaa", bpe.END_OF_TEXT]
    for _ in range(3000):
        chosen = rng.sample(pieces, 5)
        text = "".join(rng.choice(chosen) for _ in range(rng.randint(1, 60)))
        size = rng.randint(13, 30) if bpe.END_OF_TEXT in text else rng.randint(1, 9)
        ids = codec.join_all([codec.encode(part) for part in bpe.cut(text, size)])
        assert np.array_equal(ids, codec.encode(text))
        assert codec.decode(ids) == text


def test_joined_parts_equal_the_tokenizers_library_around_white_space():
    library = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    codec, rng = bpe.codec(bpe.rank_file()), random.Random(6)
    space = [chr(i) for i in range(0x3001) if bpe.SPACE.match(chr(i))]
    assert len(space) == 25
    for _ in range(4000):
        chosen = [*rng.sample(space, 3), " ", "\x85", *rng.sample(["a", "the", "'s", "'", "99", "²", "!!", "🙂"], 2)]
        text = "".join(rng.choice(chosen) for _ in range(rng.randint(2, 40)))
        ids = codec.join_all([codec.encode(part) for part in bpe.cut(text, rng.randint(1, 9))])
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids


def test_main_text_leaves_out_menus_comments_and_notices():
    # A page made up for this test.
    page = """<body><div id="menu"><a href=x>One</a></div><div class="content has-sidebar"><h1>Title</h1><div class=body>
      <p>First paragraph, with some text &amp; more. It goes on, and on.<p>Short.<ul><li>item one<li>item two</ul>
      <p>Another long paragraph, of words; and punctuation. Yes.</div></div><script>var x = "<p>no</p>";</script>
      <section id="comments"><p>I think, that this is great. Really, great. A lot of text, here, by a reader.</p></section>
      <div class="cookie-notice">We use cookies, ok?</div><footer>Foo.</footer>"""
    assert html_text.main_text(page) == ("Title First paragraph, with some text & more. It goes on, and on. Short. item one "
                                         "item two Another long paragraph, of words; and punctuation. Yes.")
    assert html_text.main_text(None) == html_text.main_text("") == html_text.main_text("<p> </p>") == ""


def test_main_text_keeps_short_sections_of_long_pages():
    # Pages made up for this test.
    body = "".join(f"<p>Paragraph {k} of the body, with some words in it. It goes on, and on, for a while.</p>" for k in range(60))
    parts = ("<header><h1>Title</h1></header><div class='lead'><p>The lead, in short. It says, what follows.</p></div>"
             f"<div class='body'>{body}</div><div class='end'><h2>Last</h2><p>The closing section, in short. It ends, here.</p></div>")
    menu = "<ul><li><a href=x>One</a></li><li><a href=y>Two</a></li></ul>"
    marked = html_text.main_text(f"<body>{menu}<article>{parts}</article></body>")
    assert marked.startswith("Title The lead, in short. It says, what follows. Paragraph 0 ")
    assert marked.endswith("for a while. Last The closing section, in short. It ends, here.")
    plain = html_text.main_text(f"<body>{menu}<div>{parts}</div></body>")
    assert plain == marked.removeprefix("Title ")


def test_bad_markup_is_read_in_time():
    """Made-up pages of a megabyte whose elements, quotes or comments never end."""
    for piece in ("<div>x", "<div></p>x", "<tr><div>x", '<p a="> "', "<p a=\"'>x", "<script", "<!-- x"):
        begun = time.monotonic()
        html_text.main_text(piece * (1_000_000 // len(piece)))
        assert time.monotonic() - begun < 60, piece


def test_pages_of_a_table(spark):
    page = "<body><nav>Menu, here.</nav><article><p>One, two.</p><p>Three.</p></article></body>"
    rows = [(1, page, "kept"), (1, page, "kept"), (2, None, None), (3, "", "x")]
    table = spark.createDataFrame(rows, "page_id long, html string, note string")
    found = html_text.extract_text(table)
    assert found.columns == ["page_id", "note", "text"]
    assert sorted(map(tuple, found.collect()), key=str) == [(1, "kept", "One, two. Three."), (1, "kept", "One, two. Three."), (2, None, ""), (3, "x", "")]
    assert html_text.extract_text(table.filter("page_id > 9")).count() == 0

"""Encoding and counting against the tokenizers library on odd texts and on real rows."""

from __future__ import annotations

import hashlib
import os
import unicodedata

import pytest
from tokenizers import Tokenizer

from kassa.llm import bpe, token_counts

ODD = [
    None,
    "",
    " ",
    "\n\n  x  ",
    "It's DON'T we'Ll 12345 ½ x²",
    "a<|endoftext|>b <|startoftext|><|endoftext|>",
    "ΟΔΟΣ ΣΑΣ İstanbul ǅ ß",
    "é é café​ \x1c\x1f\x85\xa0　 tab\tend ",
    "日本語のテキスト 👩‍👩‍👧 🇫🇷 नमस्ते",
    "x" * 3000,
    "abcdefghij" * 400,
    "Ab1!" * 500,
    "\x00�\U0010ffff",
]


@pytest.fixture(scope="module")
def folder():
    path = os.environ.get("TOKENIZER_DIR")
    if not path:
        pytest.skip("TOKENIZER_DIR is not set")
    return path


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_encoding_matches_the_library(documents, folder):
    path = os.path.join(folder, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    got = {r.doc_id: r for r in bpe.encoded_digests(documents(*enumerate(ODD)), path).collect()}
    for i, text in enumerate(ODD):
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert tuple(got[i])[1:] == (len(ids), sha(" ".join(map(str, ids))), sha(decoded)), repr(text)[:40]


def test_counts_match_the_library(documents, folder):
    path = os.path.join(folder, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    got = {r.doc_id: r for r in token_counts.token_counts(documents(*enumerate(ODD)), path).collect()}
    for i, text in enumerate(ODD):
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        assert tuple(got[i])[1:] == (len((text or "").encode()), n, n > 1024), repr(text)[:40]


def test_every_assigned_character_splits_as_in_the_library(folder):
    words, counter = (os.path.join(folder, f) for f in ("word_bpe_49k.json", "byte_bpe_50k.json"))
    own, library = bpe.WordVocabulary(words), Tokenizer.from_file(words)
    counts, count_library = token_counts.TokenCounter(counter), Tokenizer.from_file(counter)
    # Characters assigned by Unicode 12 at the latest: newer ones differ between library versions.
    texts = [f"a{c}1 {c}" for c in map(chr, range(0x3000)) if unicodedata.category(c) not in ("Cs", "Cn")]
    differ = [t for t in texts if own.encode(t).tolist() != library.encode(t, add_special_tokens=False).ids]
    differ += [t for t in texts if counts.count(t) != len(count_library.encode(t, add_special_tokens=False).ids)]
    assert not differ


def test_long_and_short_words_merge_alike(folder):
    ranks = bpe.WordVocabulary(os.path.join(folder, "word_bpe_49k.json")).ranks
    for text in ("thethethe" * 20, "aaaaaaaaaaaaaaaaaaaaa", "internationalization"):
        bounds = list(range(len(text) + 1))
        assert bpe.merged(text, bounds[:], ranks) == bpe._merged_long(text, bounds, ranks)


def test_empty_table(documents, folder):
    assert bpe.encoded_digests(documents(), os.path.join(folder, "word_bpe_49k.json")).count() == 0
    assert token_counts.token_counts(documents(), os.path.join(folder, "byte_bpe_50k.json")).count() == 0

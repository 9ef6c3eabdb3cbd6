"""Tokenize texts with a public byte-level tokenizer, remembering the ids of words."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from keyspan.llm.alignment import byte_level_alphabet

#: A space beside other white space, where a token may hold several, or at an end; and rarer white space anywhere.
_UNUSUAL = (" [ \n\t\r]|[\n\t\r] |^ | $"
            "|[\x0b\x0c\x1c-\x1f\x85\xa0\u1680\u180e\u2000-\u200b\u2028\u2029\u202f\u205f\u3000\ufeff]")
#: How a byte-level vocabulary writes a space.
_SPACE = "\u0120"
#: The byte behind each character of such a vocabulary, and the character that shows each byte.
_BYTES = byte_level_alphabet()
_SHOWN = np.array([ord(c) for c in sorted(_BYTES, key=_BYTES.get)], "<u2")
#: A word before a sign that often follows one.
_STOPPED = r"\pL[,.]$"
#: Bytes of words and ids after which only those that the latest texts use are kept.
REMEMBERED = 50_000_000
#: New words that go through the tokenizer as one text.
WORDS = 1000
#: Characters of texts that are tokenized together.
TOGETHER = 4_000_000


class TokenCache:
    """Gives ids as unsigned 32-bit numbers in the machine's order, little-endian on common ones.

    A single space between visible characters always starts a token of a
    byte-level tokenizer, so a text can be cut there. Only words that were not
    seen before go through the tokenizer. A worker keeps its memory for later
    tasks. Texts with other white space around a space go through the tokenizer
    whole.
    """

    def __init__(self, path: str):
        self.tokenizer, self.merger, self.spaced, self.known = _loaded(path)

    def encode(self, text: str) -> bytes:
        return self._together([text])[0]

    def encode_all(self, texts: Iterable[str]) -> Iterator[bytes]:
        """The ids of each text, in order."""
        group, size = [], 0
        for text in texts:
            group.append(text)
            size += len(text)
            if size >= TOGETHER:
                yield from self._together(group)
                group, size = [], 0
        yield from self._together(group)

    def _together(self, texts: list[str]) -> list[bytes]:
        starts, rests = [], []
        unusual = pc.match_substring_regex(pa.array(texts, pa.large_string()), _UNUSUAL)
        for text, whole in zip(texts, unusual.to_pylist(), strict=True):
            start, _, rest = (text, "", "") if whole else text.partition(" ")
            starts.append(start)
            rests.append(rest or None)
        split = pc.split_pattern(pa.array(rests, pa.large_string()), " ")
        coded = split.flatten().dictionary_encode()
        ids = self._word_ids(coded.dictionary).take(coded.indices)
        joined = pc.binary_join(pa.ListArray.from_arrays(split.offsets, ids), _binary(b""))
        return [a + b for a, b in zip(self._ids(starts), joined.to_pylist(), strict=True)]

    def _word_ids(self, words: pa.Array) -> pa.Array:
        """The ids of each of these words after a space."""
        # A stop after a letter is a token of its own, so the word is enough.
        stopped = pc.match_substring_regex(words, _STOPPED)
        coded = pc.if_else(stopped, pc.utf8_slice_codeunits(words, 0, -1), words).dictionary_encode()
        comma, period = map(_binary, self._ids([",", "."]))
        stops = pc.if_else(stopped, pc.if_else(pc.ends_with(words, ","), comma, period), _binary(b""))
        return pc.binary_join_element_wise(self._remembered(coded.dictionary).take(coded.indices), stops, _binary(b""))

    def _remembered(self, words: pa.Array) -> pa.Array:
        """The ids of each of these different words after a space; new ones are tokenized and remembered."""
        known, ids = self.known
        at = np.array(pc.index_in(words, value_set=known).fill_null(-1))
        seen, new = np.flatnonzero(at >= 0), np.flatnonzero(at < 0)
        if known.nbytes + ids.nbytes > REMEMBERED:
            known, ids = known.take(at[seen]), ids.take(at[seen])
            at[seen] = np.arange(len(seen))
        merged = pc.utf8_is_alpha(words.take(new)).to_numpy(zero_copy_only=False) & (self.merger is not None)
        letters, others = new[merged], new[~merged]
        at[letters] = len(known) + np.arange(len(letters))
        at[others] = len(known) + len(letters) + np.arange(len(others))
        self.known[:] = (pa.concat_arrays([known, words.take(letters), words.take(others)]),
                         pa.concat_arrays([ids, self._new(words.take(letters), True), self._new(words.take(others), False)]))
        return self.known[1].take(at)

    def _new(self, words: pa.Array, letters: bool) -> pa.Array:
        """The ids of each word after a space, from texts of many: there, only a word's first token has a space.

        No token reaches from a letter over a space. So words of ``letters`` need
        only the merges, without splitting the text first, which takes longer.
        """
        if not len(words):
            return pa.array([], pa.large_binary())
        given = words.to_numpy(zero_copy_only=False)
        texts, tokenizer = [" " + " ".join(given[i:i + WORDS]) for i in range(0, len(given), WORDS)], self.tokenizer
        if letters:
            texts, tokenizer = map(_shown, texts), self.merger
        ids = np.concatenate([np.array(tokenizer.encode_batch_fast([t], add_special_tokens=False)[0].ids, np.uint32)
                              for t in texts])
        ends = 4 * np.append(np.flatnonzero(self.spaced[ids]), len(ids))
        if len(ends) != len(words) + 1 or ends[0]:
            raise ValueError("the tokenizer does not start a token at each single space")
        return pa.Array.from_buffers(pa.large_binary(), len(words), [None, pa.py_buffer(ends), pa.py_buffer(ids)])

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes()
                for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def _shown(text: str) -> str:
    """The text's bytes as a byte-level vocabulary writes them."""
    return _SHOWN[np.frombuffer(text.encode(), np.uint8)].tobytes().decode("utf-16-le")


def _binary(value: bytes) -> pa.Scalar:
    return pa.scalar(value, pa.large_binary())


@cache
def _loaded(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    spaced = np.zeros(tokenizer.get_vocab_size(), bool)
    spaced[[i for token, i in tokenizer.get_vocab().items() if token.startswith(_SPACE)]] = True
    merger = Tokenizer(tokenizer.model) if merges_alone(tokenizer) else None
    return tokenizer, merger, spaced, [pa.array([], pa.large_string()), pa.array([], pa.large_binary())]


def merges_alone(tokenizer) -> bool:
    """Whether the merges alone, without splitting the text first, give the ids of words of letters."""
    from tokenizers.models import BPE
    from tokenizers.pre_tokenizers import ByteLevel

    model, splitter = tokenizer.model, tokenizer.pre_tokenizer
    if not (isinstance(model, BPE) and not model.ignore_merges and tokenizer.normalizer is None
            and isinstance(splitter, ByteLevel) and splitter.use_regex):
        return False
    if any(token.content.isalpha() for token in tokenizer.get_added_tokens_decoder().values()):
        return False
    longer = (bytes(_BYTES.get(c, 0) for c in token) for token in tokenizer.get_vocab() if _SPACE in token[1:])
    return not any(re.search(r"\S ", token.decode(errors="replace")) for token in longer)

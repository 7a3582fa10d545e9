"""Applying a tokenizer of the ``tokenizers`` library to batches of texts, inside a task."""

from __future__ import annotations

import os
import re
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from vetload.llm.words import gather_runs, lengths_to_offsets, split_words

_REMEMBERED_BYTES = 32 << 20
# Most words are Latin letters with at most a full stop or a comma after them.
_PLAIN_WORD_PATTERN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,]?)")
_PLAIN_LETTERS = "".join(filter(_PLAIN_WORD_PATTERN.fullmatch, map(chr, range(256))))
_PROBE_TEXT = f"It's  a probe,\tof 12 Wörter.\n\nThe {_PLAIN_LETTERS} end "


@dataclass(frozen=True)
class EncodingConfig:
    """How texts become ids: a ``tokenizers`` definition, and the id that follows every document.

    ``by_word`` suits a tokenizer that drops white space, never looks across it, and parts letters from punctuation.
    Each distinct word is then encoded once per task, which gives the same ids many times faster.
    """

    definition: str
    end_id: int
    by_word: bool = False

    @classmethod
    def from_file(
        cls, path: str | Path, end_id: int, by_word: bool = False
    ) -> EncodingConfig:
        """Read the definition here, so that executors need no copy of the file."""
        encoding = cls(Path(path).read_text(encoding="utf-8"), end_id, by_word)
        if by_word and not Encoder(encoding).works_by_word():
            raise ValueError(f"{path} gives other ids when it is applied word by word")
        return encoding


class Encoder:
    """A task's tokenizer. Each way of encoding returns the ids of all its inputs end to end, and where each ends."""

    def __init__(self, encoding: EncodingConfig):
        # A task has one core. The library's own threads would only add a cache each, which it never frees.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._encoding = encoding
        self._tokenizer = Tokenizer.from_str(encoding.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        largest_id = max(self._tokenizer.get_vocab_size() - 1, encoding.end_id)
        self.id_type = np.dtype(np.uint16 if largest_id < 1 << 16 else np.uint32)
        self._for_model = {
            ord(letter): self._prepared(letter) for letter in _PLAIN_LETTERS
        }
        self._marks = dict(zip(["", ".", ","], self._encode(["", ".", ","])))
        # Entry i is the word ``_words[i]``, with the ids ``_ids[_bounds[i]:_bounds[i + 1]]``.
        self._words, self._bounds, self._ids = (
            pa.array([], pa.large_binary()),
            lengths_to_offsets([]),
            np.empty(0, self.id_type),
        )

    def documents(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The texts' ids, each text's followed by the end id."""
        ids, ends = (
            self._by_word(texts) if self._encoding.by_word else self._by_text(texts)
        )
        return np.insert(ids, ends, self._encoding.end_id), ends + np.arange(
            1, len(ends) + 1
        )

    def works_by_word(self) -> bool:
        added = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        probes = [text.encode() for text in (_PROBE_TEXT, *added)]
        return np.array_equal(self._by_word(probes)[0], self._by_text(probes)[0])

    def _by_text(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        ids = self._encode([text.decode(errors="replace") for text in texts])
        return (
            np.fromiter(chain.from_iterable(ids), self.id_type),
            lengths_to_offsets(list(map(len, ids)))[1:],
        )

    def _by_word(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(texts)
        entries = self._remember(words.vocabulary)
        places, lengths = gather_runs(self._bounds, entries)
        ids = self._ids[places]
        bounds = lengths_to_offsets(lengths)
        places, lengths = gather_runs(bounds, words.codes)
        return ids[places], lengths_to_offsets(lengths)[words.bounds[1:]]

    def _remember(self, vocabulary: pa.Array) -> np.ndarray:
        """Encode the words that are new, and return every word's entry."""
        if self._words.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            self._keep_first(len(self._words) // 2)
        wanted = pc.index_in(self._words, value_set=vocabulary)
        entries = np.full(len(vocabulary), -1)
        entries[wanted.drop_null().to_numpy()] = pc.indices_nonzero(
            wanted.is_valid()
        ).to_numpy()
        unknown = np.flatnonzero(entries < 0)
        entries[unknown] = len(self._words) + np.arange(len(unknown))
        new = vocabulary.take(unknown)
        ids, ends = self._encode_words(new.to_pylist())
        self._words = pa.concat_arrays([self._words, new])
        self._bounds, self._ids = np.append(
            self._bounds, len(self._ids) + ends
        ), np.append(self._ids, ids)
        return entries

    def _keep_first(self, count: int) -> None:
        """Forget the other words. Those met first are mostly the commonest."""
        self._words, self._bounds = self._words[:count], self._bounds[: count + 1]
        self._ids = self._ids[: self._bounds[-1]]

    def _encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Plain words go straight to the tokenizer's model, since its steps before that take most of the time."""
        ids = []
        ends = []
        tokenize = self._tokenizer.model.tokenize
        for word in (word.decode(errors="replace") for word in words):
            if plain := _PLAIN_WORD_PATTERN.fullmatch(word):
                ids += [
                    token.id for token in tokenize(plain[1].translate(self._for_model))
                ]
                ids += self._marks[plain[2]]
            else:
                ids += self._encode([word])[0]
            ends.append(len(ids))
        return np.array(ids, self.id_type), np.array(ends, np.int64)

    def _prepared(self, letter: str) -> str:
        """What the tokenizer's normalizer and pre-tokenizer make of a letter."""
        normalizer = self._tokenizer.normalizer
        splitter = self._tokenizer.pre_tokenizer
        normal = letter if normalizer is None else normalizer.normalize_str(letter)
        return (
            normal
            if splitter is None
            else "".join(piece for piece, _ in splitter.pre_tokenize_str(normal))
        )

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [
            each.ids
            for each in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

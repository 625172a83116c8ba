"""Counting tokens word by word, so that words which return are encoded once."""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache
from pathlib import Path

import numpy as np

SPACE = r"\t-\r \x85\xa0  -     　"
#: A word with the one white-space character before it, or white space that no word follows directly.
PIECE = re.compile(f"[{SPACE}]?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])")


def tokenizer_path(tokenizer: str) -> Path:
    """A tokenizer's file: the path given, or that name in the folder TOKENIZER_DIR."""
    path = Path(tokenizer)
    return path if path.exists() else Path(os.environ["TOKENIZER_DIR"], tokenizer)


class TokenMemo:
    """Token counts of a text's pieces, as the ``tokenizers`` library gives them for the whole text.

    These tokenizers start a new word at the start of each piece, so the
    tokens of a text are those of its pieces in a row.  Special tokens that
    a text spells out are pieces of their own.  At most ``limit`` pieces of
    up to ``longest`` characters are remembered; then the memory starts
    afresh.
    """

    def __init__(self, vocabulary: str, limit: int = 1_000_000, longest: int = 64):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        rules = json.loads(vocabulary)
        self._special = sorted((t["content"] for t in rules["added_tokens"]), key=len, reverse=True)
        self._folds = '"Lowercase"' in json.dumps(rules["normalizer"])
        tokenizer = Tokenizer.from_str(vocabulary.replace('"trim_offsets": true', '"trim_offsets": false'))
        self._encode, self._encode_with_offsets = tokenizer.encode_batch_fast, tokenizer.encode
        self._limit, self._longest, self._known = limit, longest, {}

    def _count(self, pieces: list[str]) -> list[int]:
        return [len(e) for e in self._encode(pieces, add_special_tokens=False)]

    def counts(self, text: str) -> tuple[list[str], list[int]]:
        """The pieces of ``text`` and the tokens of each."""
        if not any(s in text for s in self._special):
            return self._plain_counts(text)
        pieces, counts = [], []
        for part in re.split(f"({'|'.join(map(re.escape, self._special))})", text):
            more = ([part], [1]) if part in self._special else self._plain_counts(part)
            pieces += more[0]
            counts += more[1]
        return pieces, counts

    def _plain_counts(self, text: str) -> tuple[list[str], list[int]]:
        pieces, known = PIECE.findall(text), self._known
        new = {p for p in pieces if p not in known}
        if new:
            if len(known) + len(new) > self._limit:
                known.clear()
                new = set(pieces)
            # Where the tokenizer drops white space and case, " The" counts as "the".
            base = {p: p.strip(" \t\n\r\v\f").lower() if self._folds and p.isascii() else p for p in new}
            missing = [b for b in set(base.values()) if b not in known]
            learnt = dict(zip(missing, self._count(missing)))
            learnt |= {p: learnt[b] if b in learnt else known[b] for p, b in base.items()}
            known.update((p, n) for p, n in learnt.items() if len(p) <= self._longest)
            return pieces, [learnt[p] if p in learnt else known[p] for p in pieces]
        return pieces, [known[p] for p in pieces]

    def prefixes(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ends of the text's prefixes, in characters, and the tokens of each, both in rising order.

        Prefixes end at each piece and, in pieces of over ``longest``
        characters (as in scripts without spaces), at each token too.
        """
        pieces, counts = self.counts(text)
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        chars, tokens = np.cumsum(sizes), np.cumsum(np.fromiter(counts, np.int64, len(counts)))
        ends, sums, done = [], [], 0
        for i in np.flatnonzero(sizes > self._longest):
            inner_ends, inner_sums = self._inside(pieces[i])
            ends += [chars[done:i], inner_ends + (chars[i] - sizes[i])]
            sums += [tokens[done:i], inner_sums + (tokens[i] - counts[i])]
            done = i
        if not ends:
            return chars, tokens
        ends, sums = np.concatenate([*ends, chars[done:]]), np.concatenate([*sums, tokens[done:]])
        # A cut word can take more tokens than the whole; the longer prefix is then the better one.
        useful = sums == np.minimum.accumulate(sums[::-1])[::-1]
        return ends[useful], sums[useful]

    def _inside(self, piece: str, back: int = 8) -> tuple[np.ndarray, np.ndarray]:
        """Ends of tokens within a piece, and the tokens that the piece has if it is cut there.

        A cut changes only the last tokens before it.  These are encoded
        anew from a token some way ``back``; if that one comes out the same,
        so do all before it, since merges never cross its start.
        """
        whole = self._encode_with_offsets(piece, add_special_tokens=False)
        ids, offsets, words = whole.ids, whole.offsets, whole.word_ids
        ends, sums, tails, starts, first = [], [], [], [0], 0
        for k in range(len(ids) - 1):
            end = offsets[k + 1][0]  # a composed character's own offsets leave out its accents
            if offsets[k][1] > end:  # within a character
                continue
            if words[k] != words[k + 1]:
                start, first, starts, tail = k + 1, k + 1, [k + 1], ""
            else:
                start = next((s for s in reversed(starts) if s <= k - back), first)
                tail = piece[offsets[start][0]:end]
                starts = [*starts[-2 * back:], k + 1]
            ends.append(end)
            sums.append(start)
            tails.append((tail, start == first, ids[start]))
        for i, encoded in enumerate(self._encode([t for t, _, _ in tails], add_special_tokens=False)):
            tail, whole_word, expected = tails[i]
            exact = not tail or whole_word or encoded.ids[:1] == [expected]
            sums[i] = sums[i] + len(encoded) if exact else 1 << 40
        return np.array(ends, np.int64), np.array(sums, np.int64)


@lru_cache(maxsize=2)
def shared_memo(vocabulary: str) -> TokenMemo:
    """One memo for all tasks that a Python worker runs."""
    return TokenMemo(vocabulary)

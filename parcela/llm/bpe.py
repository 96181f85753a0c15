"""Byte-pair encoding of words by speculation and verification.

A tokenizer file with word ends (``</w>``) splits a text into pieces (letters, single digits, runs of other
signs) and merges each piece by itself.  For each distinct piece this module proposes the greedy longest-match
tokens, which is right for most pieces, and checks every adjacent pair of proposed tokens at once: two tokens
may stand side by side if no merge across their border would have come before the merges that built them.
Only pieces with a pair that fails are merged step by step, one merge in each of them at a time.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from functools import lru_cache
from itertools import chain, compress

import numpy as np
import regex

END = b"</w>"
NEVER = 1 << 30
# the white space that the tokenizer's pattern drops
SPACE = r"\t-\r \x85\xa0  -     　"
PIECES = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|\p{{L}}+|\p{{N}}|[^{SPACE}\p{{L}}\p{{N}}]+")


# longer pieces are proposed and merged one by one
SHORT = 100


class _Numbers:
    """Small whole numbers by 62-bit keys, looked up for many keys at once; -1 where there is none."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.bits = max(4, int(len(keys) * 4).bit_length())
        self.keys = np.full(1 << self.bits, -1, dtype=np.int64)
        self.values = np.full(1 << self.bits, -1, dtype=np.int32)
        at, left = self._place(keys), np.arange(len(keys))
        while len(left):
            free = self.keys[at] < 0
            self.keys[at[free]] = keys[left[free]]
            own = self.keys[at] == keys[left]
            self.values[at[own]] = values[left[own]]
            at, left = (at[~own] + 1) & (len(self.keys) - 1), left[~own]

    def _place(self, keys: np.ndarray) -> np.ndarray:
        spread = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (spread >> np.uint64(64 - self.bits)).astype(np.int64)

    def get(self, keys: np.ndarray) -> np.ndarray:
        at = self._place(keys)
        found = self.keys[at]
        out = self.values[at]
        left = np.flatnonzero((found != keys) & (found >= 0))
        out[(found != keys)] = -1
        while len(left):
            at[left] = (at[left] + 1) & (len(self.keys) - 1)
            found = self.keys[at[left]]
            same = found == keys[left]
            out[left[same]] = self.values[at[left[same]]]
            left = left[~same & (found >= 0)]
        return out


def _byte_signs() -> dict[str, int]:
    """Byte for each printable sign that stands for it in the vocabulary file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(other)}


class WordBpe:
    """Encoder and decoder for one tokenizer file.  ``cache_size`` bounds the remembered words."""

    def __init__(self, path: str, cache_size: int = 400_000):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        signs, model = _byte_signs(), spec["model"]

        def raw(token: str) -> bytes:
            end = token.endswith("</w>")
            body = token[:-4] if end else token
            return bytes(signs[c] for c in body) + (END if end else b"")

        self.special = {t["content"].encode(): t["id"] for t in spec["added_tokens"]}
        self.split_special = regex.compile(b"(" + b"|".join(map(regex.escape, self.special)) + b")")
        self.ids = {raw(t): k for t, k in model["vocab"].items() if t.encode() not in self.special}
        self.size = max([*self.ids.values(), *self.special.values()]) + 1
        self.names = [b""] * self.size
        for token, k in model["vocab"].items():
            self.names[k] = token.encode()
        for token, k in self.special.items():
            self.names[k] = token
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.merges = [(self.ids[raw(a)], self.ids[raw(b)], self.ids[raw(a + b)]) for a, b in merges]
        self.ranks = {(a, b): r for r, (a, b, _) in reversed(list(enumerate(self.merges)))}
        keys = np.array([a * self.size + b for a, b in self.ranks], dtype=np.int64)
        order = np.argsort(keys)
        self.pair_keys = keys[order]
        self.pair_ranks = np.fromiter(self.ranks.values(), dtype=np.int64)[order]
        self.rank_of = _Numbers(self.pair_keys, self.pair_ranks)
        self.merged = np.array([c for _, _, c in self.merges], dtype=np.int64)
        self.byte_ids = np.array([self.ids[bytes([b])] for b in range(256)], dtype=np.int64)
        self.last_ids = np.array([self.ids[bytes([b]) + END] for b in range(256)], dtype=np.int64)
        self._grow_tree()
        self._borders()
        self.cache_size = cache_size
        # two generations each: a full one becomes the old one, from which words in use come back
        self.words: dict[bytes, bytes] = {}
        self.old_words: dict[bytes, bytes] = {}
        self.pieces: dict[bytes, bytes] = {}
        self.old_pieces: dict[bytes, bytes] = {}

    def _grow_tree(self) -> None:
        """Tree of the tokens' bytes: the next node by node and byte, and the token that ends at each node.

        ``inner`` holds tokens inside a piece, ``final`` those that close one.
        """
        nodes: dict[bytes, int] = {b"": 0}
        steps = []
        for t in self.ids:
            body = t.removesuffix(END)
            for k in range(1, len(body) + 1):
                if body[:k] not in nodes:
                    nodes[body[:k]] = len(nodes)
                    steps.append((nodes[body[:k - 1]] << 8 | body[k - 1], nodes[body[:k]]))
        self.steps = _Numbers(*np.array(steps, dtype=np.int64).T)
        self.inner, self.final = (np.full(len(nodes), -1, dtype=np.int64) for _ in range(2))
        for t, k in self.ids.items():
            (self.final if t.endswith(END) else self.inner)[nodes[t.removesuffix(END)]] = k

    def _borders(self) -> None:
        """For each token the symbols at its left and right border while it is built, and when each is merged."""
        made = {}
        for r, (_, _, c) in enumerate(self.merges):
            made.setdefault(c, r)
        right = [[(k, NEVER)] for k in range(self.size)]
        left = [[(k, NEVER)] for k in range(self.size)]
        self.sound = np.ones(self.size, dtype=bool)
        for c, r in sorted(made.items(), key=lambda x: x[1]):
            a, b, _ = self.merges[r]
            right[c] = [*right[b][:-1], (b, r), (c, NEVER)]
            left[c] = [*left[a][:-1], (a, r), (c, NEVER)]
            # a token that other merges would pre-empt never comes out of the exact merge
            self.sound[c] = self.sound[a] and self.sound[b]
        depth = max(map(len, right + left))

        def table(side: list) -> tuple[np.ndarray, np.ndarray]:
            full = np.array([x + [x[-1]] * (depth - len(x)) for x in side], dtype=np.int64)
            return full[:, :, 0].copy(), full[:, :, 1].copy()

        self.right, self.right_until = table(right)
        self.left, self.left_until = table(left)
        parts = np.array([self.merges[made[c]][:2] if c in made else (-1, -1) for c in range(self.size)])
        both = np.flatnonzero(parts[:, 0] >= 0)
        # the two halves of a token meet exactly at the merge that makes it, never before
        early = self._first_cross(parts[both, 0], parts[both, 1]) != np.array([made[c] for c in both])
        bad = set(both[early].tolist())
        for c in sorted(made, key=made.get):
            a, b = self.merges[made[c]][:2]
            self.sound[c] = c not in bad and self.sound[a] and self.sound[b]

    def _first_cross(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Rank of the first merge across the border of tokens ``a`` and ``b``; ``NEVER`` where there is none."""
        out = np.full(len(a), NEVER, dtype=np.int64)
        at = np.arange(len(a))
        i, j = np.zeros(len(a), dtype=np.int64), np.zeros(len(a), dtype=np.int64)
        while len(at):
            x, y = self.right[a[at], i], self.left[b[at], j]
            tx, ty = self.right_until[a[at], i], self.left_until[b[at], j]
            key = x * self.size + y
            k = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
            m = np.where(self.pair_keys[k] == key, self.pair_ranks[k], NEVER)
            # of equal pairs the leftmost merges first
            cross = (m < tx) & (m <= ty)
            out[at[cross]] = m[cross]
            on = ~cross & (np.minimum(tx, ty) < NEVER)
            step = tx <= ty
            i, j, at = (i + step)[on], (j + ~step)[on], at[on]
        return out

    def merge(self, piece: bytes) -> list[int]:
        """Exact merge of one piece, lowest rank first and leftmost among equals, in O(n log n)."""
        n = len(piece)
        ids = [self.ids[piece[k:k + 1]] for k in range(n - 1)] + [self.ids[piece[-1:] + END]]
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        ranks = self.ranks
        heap = [(r, k, ids[k], ids[k + 1]) for k in range(n - 1) if (r := ranks.get((ids[k], ids[k + 1]))) is not None]
        heapq.heapify(heap)
        while heap:
            r, k, x, y = heapq.heappop(heap)
            q = after[k]
            if ids[k] != x or q >= n or ids[q] != y:
                continue
            ids[k], ids[q] = self.merges[r][2], -1
            after[k] = after[q]
            if after[q] < n:
                before[after[q]] = k
                if (s := ranks.get((ids[k], ids[after[k]]))) is not None:
                    heapq.heappush(heap, (s, k, ids[k], ids[after[k]]))
            p = before[k]
            if p >= 0 and (s := ranks.get((ids[p], ids[k]))) is not None:
                heapq.heappush(heap, (s, p, ids[p], ids[k]))
        return [t for t in ids if t >= 0]

    def _merge_all(self, data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Exact merges of many pieces side by side: ids and their piece.  ``data`` holds the pieces' bytes in turn."""
        ids = self.byte_ids[data]
        ids[ends - 1] = self.last_ids[data[ends - 1]]
        own = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
        done_ids, done_own = [], []

        def ranks(at: np.ndarray) -> np.ndarray:
            """Rank of the pair that starts at each place; ``NEVER`` for the last token of a piece."""
            on = np.minimum(at + 1, len(ids) - 1)
            found = self.rank_of.get(ids[at] * self.size + ids[on])
            return np.where((found >= 0) & (own[on] == own[at]) & (on > at), found, NEVER)

        rank = ranks(np.arange(len(ids)))
        while len(ids):
            starts = np.flatnonzero(np.diff(own, prepend=-1))
            low = np.repeat(np.minimum.reduceat(rank, starts), np.diff(starts, append=len(ids)))
            open_ = low < NEVER
            if not open_.all():
                done_ids.append(ids[~open_])
                done_own.append(own[~open_])
                ids, own, rank, low = ids[open_], own[open_], rank[open_], low[open_]
            first = np.flatnonzero(rank == low)
            first = first[np.diff(own[first], prepend=-1) != 0]
            ids[first] = self.merged[rank[first]]
            keep = np.ones(len(ids), dtype=bool)
            keep[first + 1] = False
            ids, own, rank = ids[keep], own[keep], rank[keep]
            first -= np.arange(len(first))
            changed = np.concatenate([first, first[first > 0] - 1])
            rank[changed] = ranks(changed)
        ids, own = np.concatenate([*done_ids, ids]), np.concatenate([*done_own, own])
        order = np.argsort(own, kind="stable")
        return ids[order], own[order]

    def _propose(self, data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Greedy longest-match tokens of many pieces side by side: ids and their piece."""
        piece, at = np.arange(len(ends)), ends - np.diff(ends, prepend=0)
        end, node, best, best_at = ends, np.zeros_like(at), np.full_like(at, -1), at.copy()
        out_ids, out_own = [], []
        while len(piece):
            node = self.steps.get(node << 8 | data[np.minimum(at, end - 1)]).astype(np.int64)
            node[at >= end] = -1
            at = at + 1
            token = self.inner[node]
            longer = (node >= 0) & (at < end) & (token >= 0)
            best, best_at = np.where(longer, token, best), np.where(longer, at, best_at)
            closed = (node >= 0) & (at == end) & (self.final[node] >= 0)
            stuck = node < 0
            give = closed | stuck
            out_ids.append(np.where(closed, self.final[node], best)[give])
            out_own.append(piece[give])
            # on from the end of the longest match
            at, node = np.where(stuck, best_at, at), np.where(stuck, 0, node)
            piece, at, end, node, best, best_at = (x[~closed] for x in (piece, at, end, node, best, best_at))
        ids, own = np.concatenate(out_ids), np.concatenate(out_own)
        order = np.argsort(own, kind="stable")
        return ids[order], own[order]

    def _learn(self, pieces: list[bytes]) -> None:
        """Encode distinct pieces: propose, test all adjacent pairs together, merge the failing ones."""
        for p in pieces:
            if len(p) > SHORT:
                self.pieces[p] = np.array(self.merge(p), dtype="<u4").tobytes()
        pieces = [p for p in pieces if len(p) <= SHORT]
        if not pieces:
            return
        data = np.frombuffer(b"".join(pieces), dtype=np.uint8)
        sizes = np.fromiter(map(len, pieces), dtype=np.int64, count=len(pieces))
        flat, owner = self._propose(data, np.cumsum(sizes))
        bad = np.zeros(len(pieces), dtype=bool)
        bad[owner[~self.sound[flat]]] = True
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        pairs, back = np.unique(flat[inner] * self.size + flat[inner + 1], return_inverse=True)
        fails = self._first_cross(pairs // self.size, pairs % self.size) < NEVER
        bad[owner[inner[fails[back]]]] = True

        def store(ids: np.ndarray, own: np.ndarray, names: list[bytes]) -> None:
            ends = (np.cumsum(np.bincount(own, minlength=len(names))) * 4).tolist()
            packed = ids.astype("<u4").tobytes()
            self.pieces.update(zip(names, [packed[a:b] for a, b in zip([0, *ends], ends)]))

        good = ~bad[owner]
        number = np.cumsum(~bad) - 1
        store(flat[good], number[owner[good]], list(compress(pieces, ~bad)))
        if bad.any():
            store(*self._merge_all(data[np.repeat(bad, sizes)], np.cumsum(sizes[bad])), list(compress(pieces, bad)))

    @staticmethod
    def _lower(text: bytes) -> bytes:
        """Composed and in lower case, sign by sign: no final sigma."""
        if text.isascii():
            return text.lower()
        text = text.decode("utf-8", "replace")
        return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower().encode()

    @staticmethod
    def _cut(words: list[bytes]) -> list[list[bytes]]:
        """The pieces of each word; a word of letters alone is one, and most others close with one sign."""
        out = []
        for word, text in zip(words, b"\n".join(words).decode().split("\n")):
            if text.isalpha():
                out.append([word])
            elif text[:-1].isalpha() and text[-1] < "\x80" and not text[-1].isalnum():
                out.append([word[:-1], word[-1:]])
            else:
                out.append([p.encode() for p in PIECES.findall(text)])
        return out

    def _refresh(self, name: str, wanted: set) -> set:
        """What of ``wanted`` the cache ``name`` doesn't hold, once older entries have come back."""
        new, old = getattr(self, name), getattr(self, "old_" + name)
        wanted = wanted - new.keys()
        if len(new) + len(wanted) > self.cache_size:
            old = new
            setattr(self, "old_" + name, old)
            setattr(self, name, new := {})
            wanted = wanted | self._in_use
        back = wanted & old.keys()
        new.update(zip(back, map(old.__getitem__, back)))
        return wanted - back

    def know(self, words: set[bytes]) -> None:
        """Make sure that every word of ``words`` (in lower case, no ASCII white space inside) is in ``self.words``."""
        self._in_use = words
        unknown = list(self._refresh("words", words))
        if not unknown:
            return
        cut = self._cut(unknown)
        self._in_use = used = set(chain.from_iterable(cut))
        if new := self._refresh("pieces", used):
            self._learn(list(new))
        known = self.pieces.__getitem__
        self.words.update(zip(unknown, [known(c[0]) if len(c) == 1 else b"".join(map(known, c)) for c in cut]))

    def encode(self, texts: list[bytes | None]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers; null is an empty text."""
        # special tokens stand for themselves; what lies between them is encoded on its own
        parts = [self.split_special.split(t) if t and b"<|" in t else [t or b""] for t in texts]
        split = [[[p] if p in self.special else self._lower(p).split() for p in own] for own in parts]
        self.know(set().union(*[w for own in split for w in own]) - self.special.keys())
        get = self.words.__getitem__
        return [b"".join(map(get, own[0])) if len(own) == 1 and parts[k][0] not in self.special else b"".join(
            [self.special[p].to_bytes(4, "little") if p in self.special else b"".join(map(get, w)) for p, w in zip(parts[k], own)])
            for k, own in enumerate(split)]

    def decode(self, ids: bytes) -> bytes:
        """The tokens' names joined by spaces, as a tokenizer file without a decoder gives them."""
        return b" ".join(map(self.names.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


@lru_cache(maxsize=1)
def load(path: str) -> WordBpe:
    """The encoder of a file, kept by the Python worker across tasks."""
    return WordBpe(path)

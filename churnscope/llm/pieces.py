"""Subword encoding with sampled segmentations, and exact decoding.

The pieces of a SentencePiece model span a lattice over each text: every path is one way to
write it.  A piece's probability falls with its place in the vocabulary, and a path's is the
product over its pieces.  Gumbel noise on the log-probabilities turns the best paths into
samples without replacement.

The search for them is A*: a node stands for all paths with a given beginning, and its
perturbed value, the best of its paths, is known from the parent's without visiting them.
The best path of a node inherits its value; the others at each step form a new node with a
value below.  So each sample costs one walk through the text, however many paths there are.

Blanks are written as U+2581 with one before the text.  Characters without a piece are
written as bytes, and so is U+2581 itself; decoding gives back the very same text.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from churnscope.llm.hashing import mix
from churnscope.llm.storage import workers_ready

MARK = "▁"
STEP = 16  # characters after which summed weights are scaled anew, as they would vanish in long runs
BATCH = 1 << 16  # characters whose lattice is held at once, but for longer texts
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SLOTS = 18


def read_pieces(model_file: str | None = None) -> list[str]:
    """Pieces of a SentencePiece model in order of their ids."""
    import sentencepiece

    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return [model.id_to_piece(i) for i in range(model.get_piece_size())]


def _pairs(codes: np.ndarray) -> np.ndarray:
    """Slot of each character with the next one."""
    return (codes[:-1] << np.uint32(_SLOTS // 2) ^ codes[1:]) & np.uint32((1 << _SLOTS) - 1)


class Pieces:
    """A vocabulary with byte pieces ``<0x00>`` to ``<0xFF>``.

    ``sharpness`` above 1 favours likely segmentations, below 1 rare ones.
    """

    def __init__(self, pieces: list[str], sharpness: float = 1.0):
        self.pieces = pieces
        ids = {p: i for i, p in enumerate(pieces)}
        self.byte = np.array([ids[f"<0x{b:02X}>"] for b in range(256)])
        special = {i for i, p in enumerate(pieces) if p.startswith("<") and p.endswith(">") and any(map(str.isalnum, p))}
        used = [(p, i) for p, i in ids.items() if i not in special and p]
        # Pairs of characters that stand side by side in some piece; a few others share their slots.
        self.joined = np.zeros(1 << _SLOTS, bool)
        for p, _ in used:
            codes = np.array([ord(c) for c in p.replace(MARK, " ")], np.uint32)
            self.joined[_pairs(codes)] = True
        weight = 1.0 / (np.arange(len(pieces)) + 10.0)
        self.weight = (weight / weight.sum()) ** sharpness
        self.rare = self.weight.min() ** 1.2
        self.longest = max(len(p) for p, _ in used)
        self.tables: list[tuple[np.ndarray, np.ndarray, int, np.ndarray, np.ndarray]] = []
        self.begins = np.zeros((self.longest + 1, 1 << _SLOTS), bool)  # by length: slots of what longer pieces begin with
        for size in range(1, self.longest + 1):
            own = [(p, i) for p, i in used if len(p) == size]
            codes = np.array([[ord(c) for c in p] for p, _ in own], np.uint64).reshape(len(own), size)
            value = np.zeros(len(own), np.uint64)
            for k in range(size):
                self.begins[k, (value >> np.uint64(64 - _SLOTS)).astype(np.int64)] = True
                value = (value + codes[:, k] + np.uint64(1)) * _MULTIPLIER
            order = np.argsort(value)
            slots = np.bincount((value >> np.uint64(64 - _SLOTS)).astype(np.int64), minlength=1 << _SLOTS)
            first = (np.cumsum(slots) - slots).astype(np.int32)  # row of each slot's least value
            values = np.append(value[order], np.uint64(2**64 - 1))
            self.tables.append((slots > 0, first, int(slots.max()), values, np.array([i for _, i in own], np.int64)[order]))

    def decode(self, ids: list[int]) -> str:
        """The text behind ``ids``."""
        at = {int(i): b for b, i in enumerate(self.byte)}
        out, raw = [], bytearray()
        for i in ids:
            if i in at:
                raw.append(at[i])
                continue
            out += [raw.decode("utf-8", "surrogatepass"), self.pieces[i].replace(MARK, " ")]
            raw.clear()
        return "".join([*out, raw.decode("utf-8", "surrogatepass")])[1:]

    def _edges(self, codes: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and piece of every edge, ordered by end; -1 for a character written as bytes.

        ``place`` is the number of a character in its run.
        """
        starts, ends, found = [], [], []
        # Places drop out when no longer piece begins like this or too little is left of their run.
        close = np.append(np.flatnonzero(place == 0)[1:], len(codes))
        left = np.repeat(close, np.diff(close, prepend=0)) - np.arange(len(codes))
        alive, value = np.arange(len(codes)), np.zeros(len(codes), np.uint64)
        own = codes.astype(np.uint64) + np.uint64(1)
        single = np.zeros(len(codes), bool)
        for size, (known, first, most, values, ids) in enumerate(self.tables, 1):
            value = (value + own[alive + (size - 1)]) * _MULTIPLIER
            slot = (value >> np.uint64(64 - _SLOTS)).astype(np.int64)
            likely = np.flatnonzero(known.take(slot))
            at, sought, row = alive[likely], value[likely], first[slot[likely]]
            for _ in range(most - 1):
                row += values[row] < sought
            good = values[row] == sought
            good &= row < len(ids)
            at, row = at[good], row[good]
            if size == 1:
                single[at] = True
            starts.append(at)
            ends.append(at + size)
            found.append(ids[row])
            more = np.flatnonzero(self.begins[size].take(slot))
            more = more[left[alive[more]] > size]
            alive, value = alive[more], value[more]
        rest = np.flatnonzero(~single)
        start, end = np.concatenate([*starts, rest]), np.concatenate([*ends, rest + 1])
        piece = np.concatenate([*found, np.full(len(rest), -1)])
        order = np.argsort(end, kind="stable")
        return start[order], end[order], piece[order]

    def _ids(self, piece: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Pieces with -1 replaced by the bytes of the character; ``first`` holds each piece's first character."""
        unknown = piece < 0
        if not unknown.any():
            return piece.astype(np.int32)
        chars = first[unknown]
        size = np.ones(len(piece), np.int64)
        size[unknown] += (chars >= 0x80).astype(np.int64) + (chars >= 0x800) + (chars >= 0x10000)
        ids = np.repeat(piece, size)
        raw = chars.astype("<u4").tobytes().decode("utf-32-le", "surrogatepass").encode("utf-8", "surrogatepass")
        ids[ids < 0] = self.byte[np.frombuffer(raw, np.uint8)]
        return ids.astype(np.int32)

    def sample(self, keys: np.ndarray, texts: list[str], k: int) -> list[list[tuple[np.ndarray, float, float]]]:
        """Up to ``k`` distinct segmentations of each text: ids, log-probability and inclusion score.

        The score is the probability that a path this likely is among the samples, given the
        best value left out.  The same ``keys`` and texts give the same samples.
        """
        raw = np.frombuffer("".join(" " + t for t in texts).encode("utf-32-le", "surrogatepass"), np.uint32)
        size = np.array([len(t) + 1 for t in texts])
        last = np.cumsum(size)
        first = last - size
        # A run ends where no piece holds the characters on both sides, so no segmentation is lost.
        opens = np.append(True, ~self.joined.take(_pairs(raw)))
        opens[first] = True
        begin = np.flatnonzero(opens)
        place = np.arange(len(raw)) - np.repeat(begin, np.diff(begin, append=len(raw)))
        place = place.astype(np.min_scalar_type(place.max()))

        # Most runs are words that come again and again: one lattice serves all runs that are equal.
        name = np.add.reduceat(mix(raw + (place.astype(np.uint64) << np.uint64(32)) + np.uint64(1)), begin)
        _, lead, kind = np.unique(name, return_index=True, return_inverse=True)
        finish = np.append(begin[1:], len(raw))
        length = (finish - begin)[lead]
        close = np.cumsum(length)  # of each different run in the lattice
        shift = finish - close[kind]  # from the lattice to the place of a run in the texts
        at = np.arange(close[-1]) + np.repeat(begin[lead] - close + length, length)
        chars, place, n = raw[at], place[at], len(at)
        codes = np.where(chars == ord(MARK), np.uint32(0x110000), chars)
        codes[chars == 32] = ord(MARK)
        start, end, piece = self._edges(codes, place)
        weight = np.where(piece < 0, self.rare, self.weight[piece])
        outer = place[start] == 0

        # Summed weight of all ways to write a run up to each character, one character at a time,
        # and the share that each edge has in it.
        total, share = np.ones(n + 1), np.empty(len(end))
        level = place[end - 1]
        order = np.argsort(level, kind="stable")
        cut = np.append(0, np.cumsum(np.bincount(level)))
        long = np.flatnonzero(length > STEP)
        for done, (a, b) in enumerate(zip(cut, cut[1:]), 1):
            edges = order[a:b]
            at = end[edges]
            new = np.flatnonzero(np.concatenate(([True], at[1:] != at[:-1])))
            gain = weight[edges] * np.where(outer[edges], 1.0, total[start[edges]])
            total[at[new]] = np.add.reduceat(gain, new)
            share[edges] = gain / total[at]
            if done % STEP == 0:
                long = long[length[long] > done]
                recent = (close - length)[long, None] + np.arange(max(1, done - self.longest), done + 1)
                total[recent] /= total[recent[:, -1:]]
        running = np.concatenate(([0.0], np.cumsum(share)))
        head = np.concatenate(([0], np.cumsum(np.bincount(end, minlength=n + 1))))  # first edge of each end

        seed = mix(keys.astype(np.int64).view(np.uint64) + np.uint64(1))
        text_of = np.repeat(np.arange(len(texts)), size)
        noise = seed[text_of] + (np.arange(len(raw)) - first[text_of]).astype(np.uint64) * _MULTIPLIER

        def chance(at: np.ndarray, draw: int) -> np.ndarray:
            """Uniform numbers from the row's key, the character before ``at`` and the draw."""
            return ((mix(noise[at - 1] + np.uint64(draw)) >> np.uint64(11)).astype(float) + 0.5) * 2.0**-53

        def walk(at: np.ndarray, own: np.ndarray, draw: int) -> tuple[np.ndarray, np.ndarray]:
            """Random edges from ``at`` in the runs ``own`` back to their openings, with the run of each."""
            edges, runs = [], []
            while len(at):
                edge, most = head[at], head[at + 1] - 1
                drawn = running[edge] + chance(at + shift[own], draw)
                open_ = np.arange(len(at))
                while len(open_ := open_[edge[open_] < most[open_]]):
                    open_ = open_[running[edge[open_] + 1] <= drawn[open_]]
                    edge[open_] += 1
                edges.append(edge)
                runs.append(own)
                more = ~outer[edge]
                at, own = start[edge[more]], own[more]
            runs = np.concatenate([*runs, np.empty(0, np.int64)]).astype(np.int64)
            edges = np.concatenate([*edges, np.empty(0, np.int64)]).astype(np.int64)
            order = np.argsort(runs, kind="stable")
            return edges[order], runs[order]

        draws = [walk(close[kind], np.arange(len(kind)), d) for d in range(k)]
        bounds = np.searchsorted(begin, np.append(first, len(raw)))  # first run of each text
        with np.errstate(divide="ignore"):
            log_share, log_rest = np.log(share), np.log(np.maximum(1 - share, 0))
            log_rest[1 - share < 1e-12] = -np.inf

        def below(rest: np.ndarray, most: float, u: np.ndarray) -> np.ndarray:
            """Best value among paths of log-probability ``rest``, known to be less than ``most``."""
            with np.errstate(over="ignore"):
                return rest - np.log(np.exp(rest - most) - np.log(u))

        found = []
        for t in range(len(texts)):
            parts = [slice(*np.searchsorted(runs, bounds[t : t + 2])) for _, runs in draws]
            edges, runs = (x[parts[0]] for x in draws[0])
            most = float(-np.log(-np.log(chance(last[t : t + 1], k)[0])))
            paths, open_, from_, taken = [], [], 0, 0.0
            while True:
                own = log_share[edges]
                before = np.cumsum(own) - own
                rest = before + log_rest[edges]
                if taken:
                    left = 1 - taken - share[edges[from_]]
                    rest[from_] = before[from_] + (np.log(left) if left > 1e-12 else -np.inf)
                value = below(rest, most, chance(end[edges] + shift[runs], k + 1 + len(paths)))
                value[:from_] = -np.inf
                paths.append((edges, runs, float(own.sum())))
                open_.append((value, edges, runs, from_, taken))
                tops = [float(o[0].max()) for o in open_]
                most = max(tops)
                if len(paths) == k or most == -np.inf:
                    break
                value, edges, runs, at_, taken_ = open_[int(np.argmax(tops))]
                from_ = int(np.argmax(value))
                value[from_] = -np.inf
                # Another edge into the same character, then a new walk from there on.
                end_, run_ = end[edges[from_]], runs[from_]
                options = np.arange(head[end_], head[end_ + 1])
                tried = [edges[from_]]
                if from_ == at_ and taken_:
                    tried += [p[0][from_] for p in paths if len(p[0]) > from_ and end[p[0][from_]] == end_ and (p[0][:from_] == edges[:from_]).all()]
                options = options[(options[:, None] != tried).all(1)]
                taken = float(share[np.unique(tried)].sum())
                pick = np.cumsum(share[options])
                u = chance(np.array([end_ + shift[run_]]), 2 * k + 1 + len(paths))[0]
                other = options[min(int(np.searchsorted(pick, u * pick[-1])), len(options) - 1)]
                draw = len(paths)
                inner = walk(np.array([start[other]]), np.array([run_]), draw)[0] if not outer[other] else np.empty(0, np.int64)
                later_edges, later_runs = (x[parts[draw]] for x in draws[draw])
                later = np.searchsorted(later_runs, run_, "right")
                edges = np.concatenate((edges[:from_], [other], inner, later_edges[later:]))
                runs = np.concatenate((runs[:from_], np.full(1 + len(inner), run_), later_runs[later:]))
            scores = [float(-np.expm1(-np.exp(min(p - most, 50.0)))) for *_, p in paths]
            for i, (edges, runs, p) in enumerate(paths):
                edges = edges[np.argsort(start[edges] + shift[runs])]
                paths[i] = (self._ids(piece[edges], chars[start[edges]]), p, scores[i])
            found.append(paths)
        return found


def encode_samples(
    docs: DataFrame,
    pieces: list[str],
    k: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
    sharpness: float = 1.0,
) -> DataFrame:
    """``k`` different segmentations of every whole text, one row each.

    Returns the id, ``sample`` (from 1, in order of their perturbed values), ``pieces`` (ids),
    ``log_prob`` and ``inclusion``.  A text with fewer segmentations gives fewer rows.  Null and
    empty texts give one row without pieces but the leading blank.  A row's samples depend on its
    id and text alone, so repeated rows repeat them; null ids share a seed.
    """
    spark = workers_ready(docs.sparkSession)
    shared = spark.sparkContext.broadcast(Pieces(pieces, sharpness))
    names = [id_col, "sample", "pieces", "log_prob", "inclusion"]

    def out(ids: list, texts: list[str]) -> pa.RecordBatch:
        found = shared.value.sample(np.array([i or 0 for i in ids]), texts, k)
        rows = [(i, n, *s) for i, own in zip(ids, found) for n, s in enumerate(own, 1)]
        own, number, lists, log_prob, score = zip(*rows)
        offsets = np.concatenate(([0], np.cumsum([len(x) for x in lists])))
        ids_ = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(lists)))
        columns = [pa.array(own, pa.int64()), pa.array(number, pa.int32()), ids_, pa.array(log_prob), pa.array(score)]
        return pa.RecordBatch.from_arrays(columns, names)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, size = [], [], 0
        for batch in batches:
            for i, text in zip(*batch.columns):
                ids.append(i.as_py())
                texts.append(text.as_py() or "")
                size += len(texts[-1]) + 1
                if size >= BATCH:
                    yield out(ids, texts)
                    ids, texts, size = [], [], 0
        if ids:
            yield out(ids, texts)

    chosen = docs.selectExpr(f"cast(`{id_col}` as long)", f"`{text_col}`")
    return chosen.mapInArrow(each, f"`{id_col}` long, sample int, pieces array<int>, log_prob double, inclusion double")

"""Language model scores from a probabilistic suffix tree over words.

The tree predicts a text's next word from the words before it.  Its root is the word
frequency of the training texts.  A context of one or two words is a state if training
has it at least ``MIN_COUNT`` times and it predicts its own next words better than the
shorter state does, by ``MIN_DIVERGENCE``.  A longer context is counted only where the
shorter one is frequent enough.  A state gives each word that followed it ``MIN_PAIR``
times or more its share, less a discount, and spreads the rest as the shorter state would::

    p(word | state) = share(state, word) + rest(state) * p(word | shorter state)

Symbols are the ``TABLE_WORDS`` most frequent words, the end of a text and one class for
all other words, which have their frequency's share of the class.  Words that training
lacks are together one member of it, so the probabilities of all known words, the end
and "an unknown word" add up to 1.

The logarithm of that is a sum with one term for each row of the tree that the place has,
so a text's score can be added up row by row, in any order and by several tasks::

    log p(word | state) = log p(word | shorter state) + log rest(state) + gain(state, word)

The tree grows with the training text, so it stays a Spark table.  The rows seen most
often, at most ``TABLE_GRAMS``, go to every task, which adds up what they give its texts.
The keys of other rows are sent to the tasks that hold these, without the texts, and
sums for each text come back.  A rare state lies with the words that followed it, so one
key asks for both.  Bit maps of a fixed size spare most look-ups of what isn't there; they
never hide a row that is.
"""

from __future__ import annotations

import pickle
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from pricelake.llm.text_arrays import Words, mix, split_words, steps
from pricelake.session import work_folder
from pricelake.sources.sinks import stage

#: Least occurrences of a state in training.
MIN_COUNT = 16
#: Least occurrences of a word after a state for a share of its own.
MIN_PAIR = 2
#: Occurrences taken from each such share for words not seen there.
DISCOUNT = 0.75
#: Least gain over the shorter state, in nats per occurrence in training.
MIN_DIVERGENCE = 0.005
#: Bits of a symbol; three fit into one number.
BITS = 20
TABLE_WORDS = (1 << BITS) - 3
TABLE_GRAMS = 1 << 20
#: Distinct counts that a task holds before it sends them on.
HELD = 1 << 20
#: Training tokens for each group of numbers that are counted together.
GROUP = 1 << 21
#: Training tokens for each group of rare rows that are looked up together.
RARE_GROUP = 1 << 22
#: Text bytes that a task works on at once; every word needs several numbers.
STEP = 1 << 19
#: Text bytes of a chunk, whose rare rows of the tree are looked up together.
CHUNK = 4 << 20
#: Bits of a cell's number in a bit map, and in each part of it that one group fills.
CELLS = 27
PART_CELLS = 21

#: Set in the keys of words of the class, which are looked up beside the tree's rows.
_OTHER_WORD = np.int64(-1 << 63)
_REST, _END = 0, 1
_WORD = (1 << BITS) - 1


@dataclass
class Root:
    """The words with a symbol of their own, by hash, and what is known of each symbol.

    Symbols: 0 stands for a state itself, 1 for a text's end, then the words from the most
    frequent on, as small numbers compress well, then the class of all others.  ``words``
    has their hashes in order and their symbols.  ``rest`` is what a state of that one
    symbol leaves to the root.
    """

    words: tuple[np.ndarray, np.ndarray]
    n: np.ndarray
    p: np.ndarray
    rest: np.ndarray


def _symbols(own: tuple[np.ndarray, np.ndarray], words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Symbols of all texts, each text's end included, the two before each, and the words' hashes.

    ``own`` has the words with a symbol of their own.
    """
    hashes = words.hashes(lower=True).view(np.int64)
    ids = np.full(len(hashes) + len(words.counts), _END, np.int64)
    symbols = np.full(len(hashes), len(own[0]) + 2)
    if len(own[0]):
        place = np.minimum(np.searchsorted(own[0], hashes), len(own[0]) - 1)
        symbols = np.where(own[0][place] == hashes, own[1][place], symbols)
    ids[np.arange(len(hashes)) + words.doc] = symbols
    last = np.concatenate([[_END], ids[:-1]])
    before = np.concatenate([[_END], last[:-1]])
    before[words.first[:-1] + np.arange(len(words.counts))] = _END
    return ids, last, before, hashes


class _Sent:
    """Numpy arrays for every task, compressed, as each executor keeps a copy of them on its disk.

    A task unpacks each array in place, so it never holds a second plain copy.
    """

    def __init__(self, context: SparkContext, value: object):
        arrays: list[pickle.PickleBuffer] = []
        frame = pickle.dumps(value, 5, buffer_callback=arrays.append)
        plain = [pa.py_buffer(x.raw()) for x in arrays]
        self._sizes = [x.size for x in plain]
        self._packed = context.broadcast((frame, [pa.compress(x, "zstd", asbytes=True) for x in plain]))

    @cached_property
    def value(self):
        frame, packed = self._packed.value
        return pickle.loads(frame, buffers=[pa.decompress(x, n, "zstd") for x, n in zip(packed, self._sizes)])

    def destroy(self) -> None:
        self._packed.destroy()


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct numbers in order, with the sums of their counts."""
    keys, counts = (np.concatenate(x) for x in zip(*parts))
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)])
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def _summed(found: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Counts of equal numbers, merged as long as they fit."""
    parts, held = [(np.zeros(0, np.int64), np.zeros(0, np.int64))], 0

    def rows():
        return pa.record_batch([pa.array(x) for x in _merged(parts)], names=["key", "n"])
    for values in found:
        parts.append(np.unique(values, return_counts=True))
        held += len(parts[-1][0])
        if held > HELD:
            parts = [_merged(parts)]
            held = len(parts[0][0])
            if held > HELD // 2:
                yield rows()
                parts, held = [(np.zeros(0, np.int64), np.zeros(0, np.int64))], 0
    yield rows()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _summed(split_words(b.column("text")).hashes(lower=True).view(np.int64) for b in steps(batches, size=STEP))


def _count_grams(own, groups: int, frequent, length: int):
    """Counts of each symbol after the one or two before it, where ``frequent`` has or may have these.

    Most numbers occur once, so they travel in sorted blocks, which take half the room of rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def grams():
            for batch in steps(batches, size=STEP):
                ids, last, before, _ = _symbols(own.value, split_words(batch.column("text")))
                if length == 1:
                    yield (last << BITS | ids)[frequent.value[last]]
                else:
                    context = before << BITS | last
                    yield (context << BITS | ids)[_may_have(frequent.value, context)]
        for batch in _summed(grams()):
            keys, n = (c.to_numpy() for c in batch.columns)
            parts = _grouped(keys, groups)
            yield pa.record_batch([
                pa.array([g for g, _ in parts], pa.int64()), pa.array([len(x) for _, x in parts], pa.int64()),
                pa.array([_block(np.diff(keys[x], prepend=0)) for _, x in parts], pa.binary()),
                pa.array([_block(n[x]) for _, x in parts], pa.binary())], names=["group", "size", "steps", "counts"])
    return run


def _grouped(keys: np.ndarray, groups: int) -> list[tuple[int, np.ndarray]]:
    """Each group with the places of its keys, in order."""
    group = (mix(keys.view(np.uint64)) % np.uint64(groups)).astype(np.int64)
    order = np.argsort(group, kind="stable")
    some, first = np.unique(group[order], return_index=True)
    return list(zip(some.tolist(), np.split(order, first[1:]))) if len(some) else []


def _block(numbers: np.ndarray) -> bytes:
    """Numbers compressed byte by byte place, as their high bytes are alike."""
    return pa.compress(numbers.view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True)


def _unblock(block: bytes, size: int) -> np.ndarray:
    places = np.frombuffer(pa.decompress(block, size * 8, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(places.reshape(8, size).T).view(np.int64).ravel()


def _merge_grams(blocks: pa.Table) -> pa.Table:
    """The numbers of one group that occur ``MIN_PAIR`` times or more, with their counts."""
    sizes = blocks.column("size").to_pylist()
    keys, n = _merged([(np.cumsum(_unblock(steps.as_py(), size)), _unblock(counts.as_py(), size))
                       for steps, counts, size in zip(blocks.column("steps"), blocks.column("counts"), sizes)])
    return pa.table({"key": keys[n >= MIN_PAIR], "n": n[n >= MIN_PAIR]})


def _cells(keys: np.ndarray) -> np.ndarray:
    return mix(keys.view(np.uint64)) >> np.uint64(64 - CELLS)


def _may_have(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """False only for keys that aren't in the bit map."""
    cells = _cells(keys)
    return (bits[cells >> np.uint64(6)] >> (cells & np.uint64(63)) & np.uint64(1)).astype(bool)


def _mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The keys' cells in sorted blocks, one or more for each part of the bit map."""
    for batch in _summed(_cells(b.column("key").to_numpy()).view(np.int64) for b in batches):
        cells = batch.column("key").to_numpy()
        some, first = np.unique(cells >> PART_CELLS, return_index=True)
        parts = np.split(cells, first[1:]) if len(some) else []
        yield pa.record_batch([pa.array(some), pa.array([len(x) for x in parts], pa.int64()),
                               pa.array([_block(np.diff(x, prepend=0)) for x in parts], pa.binary())],
                              names=["part", "size", "steps"])


def _fill_part(blocks: pa.Table) -> pa.Table:
    """One part of the bit map."""
    cells = np.zeros(1 << PART_CELLS, bool)
    for size, steps_ in zip(blocks.column("size"), blocks.column("steps")):
        cells[np.cumsum(_unblock(steps_.as_py(), size.as_py())) & (1 << PART_CELLS) - 1] = True
    return pa.table({"part": blocks.column("part")[:1], "bits": pa.array([np.packbits(cells, bitorder="little").tobytes()])})


def _bit_map(keys: DataFrame) -> np.ndarray:
    """A map of ``2 ** CELLS`` bits with that of each key set."""
    found = (keys.select("key").mapInArrow(_mark, "part long, size long, steps binary")
             .groupBy("part").applyInArrow(_fill_part, "part long, bits binary").toArrow())
    out = np.zeros((1 << CELLS - PART_CELLS, 1 << PART_CELLS - 6), np.uint64)
    for part, bits in zip(found.column("part").to_pylist(), found.column("bits")):
        out[part] = np.frombuffer(bits.as_buffer(), np.uint64)
    return out.ravel()


def _grow_group(symbols, counts: pa.Table, contexts: pa.Table | None) -> pa.Table:
    """The states among some contexts, of which ``counts`` has all rows."""
    times, p, rest = symbols.value
    order = np.argsort(counts.column("key").to_numpy())
    keys, n, above = (counts.column(c).to_numpy()[order] for c in ("key", "n", "above"))
    if contexts is None:
        times = times[keys >> BITS]
    else:
        order = np.argsort(contexts.column("key").to_numpy())
        times = _look_up(keys >> BITS, *(contexts.column(c).to_numpy()[order] for c in ("key", "n")))[1]
    keys, n, above, times = (x[times >= MIN_COUNT] for x in (keys, n, above, times))
    state = keys >> BITS
    first = np.flatnonzero(np.diff(state, prepend=-1))
    if not len(first):
        return pa.table({"key": keys, "n": n, "value": above})
    of = np.repeat(np.arange(len(first)), np.diff(first, append=len(keys)))
    parent = rest[state & _WORD] * p[keys & _WORD] * 10 ** above
    share = (n - DISCOUNT) / times
    left = 1 - np.add.reduceat(share, first)
    gain = np.add.reduceat(n * np.log(share / parent + left[of]), first)
    gain += (times[first] - np.add.reduceat(n, first)) * np.log(left)
    good = gain >= MIN_DIVERGENCE * times[first]
    rows, own = good[of], first[good]
    return pa.table({"key": np.concatenate([keys[rows], state[own] << BITS]),
                     "n": np.concatenate([n[rows], times[own].astype(np.int64)]),
                     "value": np.concatenate([np.log10(share / parent / left[of] + 1)[rows], np.log10(left[good])])})


def grow(counts: DataFrame, symbols, groups: int, shorter: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """The states of one length: ``key, n, value``.

    ``symbols`` has each symbol's count, chance and rest in the root, and ``counts`` the
    occurrences ``n`` of each ``key``, a context and its next symbol.  ``shorter`` are the
    counts and the shares one word shorter; without them the root is the parent.  Values
    are logarithms to base 10: where the next symbol is 0, of what the state leaves to its
    parent; else of how many times likelier the symbol is than that.  After one state come
    at most as many rows as there are symbols, so a group of states fits into a task.
    """
    def by_state(rows: DataFrame, state) -> DataFrame:
        return rows.withColumn("part", F.pmod(F.xxhash64(state), F.lit(groups)).cast("int")).groupBy("part")
    state, kind = F.shiftright("key", BITS), "key long, n long, value double"
    if shorter is None:
        return by_state(counts.withColumn("above", F.lit(0.0)), state).applyInArrow(
            lambda rows: _grow_group(symbols, rows, None), kind)
    pairs, shares = shorter
    shares = shares.select(F.col("key").alias("_key"), "value")
    rows = counts.join(shares, F.col("key").bitwiseAND((1 << 2 * BITS) - 1) == F.col("_key"), "left").select(
        "key", "n", F.coalesce("value", F.lit(0.0)).alias("above"))
    return by_state(rows, state).cogroup(by_state(pairs, F.col("key"))).applyInArrow(
        lambda rows, contexts: _grow_group(symbols, rows, contexts), kind)


def _look_up(wanted: np.ndarray, keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether ordered ``keys`` have each wanted one, and its value or 0."""
    if not len(keys):
        return np.zeros(len(wanted), bool), np.zeros(len(wanted))
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    found = keys[at] == wanted
    return found, np.where(found, values[at], 0.0)


def _homes(keys: np.ndarray, states: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """What a key's group depends on: its context if that has two words and isn't in ``states``, else the key.

    So a rare state and its words are in one group.  Words after a frequent state are
    spread, as too many places of the texts ask for them.
    """
    context = keys & ~_WORD
    return np.where((keys >> 2 * BITS > 0) & ~_look_up(context, *states)[0], context, keys)


def _packed(batch: pa.RecordBatch) -> bytes:
    out = pa.BufferOutputStream()
    with pa.ipc.new_stream(out, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_batch(batch)
    return out.getvalue().to_pybytes()


def _score_frequent(kind: pa.DataType, own, symbols, frequent, rare, groups: int, rare_states: bool):
    """What the root and frequent rows of the tree give each text, and the keys that ``rare`` may have.

    A chunk of texts becomes a list of blocks: its scores so far, and for each group of
    rare rows the keys to look up there, each with its text's place in the chunk.
    ``symbols`` has the logarithms of each symbol's chance and rest in the root.  Without
    ``rare_states`` every state is a frequent row.
    """
    block_type = pa.list_(pa.struct([("group", pa.int64()), ("size", pa.int64()), ("steps", pa.binary()),
                                     ("places", pa.binary()), ("scores", pa.binary())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base, left = symbols.value
        states, shares = frequent.value
        known = base > base[-1]  # the last one is a word that training lacks

        def score(texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
            words = split_words(texts)
            ids, last, before, hashes = _symbols(own.value, words)
            begin = words.first[:-1] + np.arange(len(texts))
            place = np.repeat(np.arange(len(texts)), words.counts + 1)
            out = base[ids] + left[last]
            # A word of the class counts as unknown until its own count is found.
            other = np.flatnonzero(ids == len(base) - 1)
            wanted, places = [hashes[other - place[other]] | _OTHER_WORD], [place[other]]

            def ask(keys: np.ndarray, at: np.ndarray) -> None:
                wanted.append(keys)
                places.append(place[at])
            # Only a state has shares, and they leave less than 1.
            one = np.flatnonzero(left[last] < 0)
            keys = last[one] << BITS | ids[one]
            found, value = _look_up(keys, *shares)
            out[one] += value
            asked = np.flatnonzero(~found)
            asked = asked[_may_have(rare.value, keys[asked])]
            ask(keys[asked], one[asked])
            context = before << 2 * BITS | last << BITS
            found, value = _look_up(context, *states)
            out += value
            two = np.flatnonzero(found)
            keys = context[two] | ids[two]
            found_share, value = _look_up(keys, *shares)
            out[two] += value
            asked = np.flatnonzero(~found_share)
            asked = asked[_may_have(rare.value, keys[asked])]
            ask(keys[asked], two[asked])
            if rare_states:  # their words are rare too, and one key asks for both rows
                two = np.flatnonzero(~found)
                two = two[_may_have(rare.value, context[two])]
                keys = context[two] | ids[two]
                ask(np.where(_may_have(rare.value, keys), keys, context[two]), two)
            sums = [words.counts.astype(np.int64) + 1, *(np.add.reduceat(x, begin) for x in (
                known[ids].astype(np.int64), base[ids], out))]
            return sums, np.concatenate(wanted), np.concatenate(places)

        for batch in steps(batches, size=CHUNK):
            sums, wanted, places, at = [], [], [], 0
            for part in steps(iter([batch]), size=STEP):
                found, asked, place = score(part.column("text"))
                sums.append(found)
                wanted.append(asked)
                places.append(place + at)
                at += part.num_rows
            scores = pa.record_batch([batch.column("doc_id").cast(kind), *(pa.array(np.concatenate(x)) for x in zip(*sums))],
                                     names=["doc_id", "n_tokens", "n_known", "base_score", "score"])
            wanted, places = np.concatenate(wanted), np.concatenate(places)
            order = np.argsort(wanted)
            wanted, places = wanted[order], places[order]
            packed = _packed(scores)
            blocks = [{"group": zlib.crc32(packed) % groups, "scores": packed}]
            blocks += [{"group": g, "size": len(x), "steps": _block(np.diff(wanted[x], prepend=0)), "places": _block(places[x])}
                       for g, x in _grouped(_homes(wanted, states), groups)]
            yield pa.record_batch([pa.array([blocks], block_type)], names=["blocks"])
    return run


def _rare_blocks(frequent, groups: int):
    """Rows of the tree in sorted blocks, one or more for each group."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0

        def blocks():
            keys, values = (np.concatenate(x) for x in zip(*parts))
            order = np.argsort(keys)
            keys, values = keys[order], values[order]
            found = _grouped(_homes(keys, frequent.value[0]), groups)
            return pa.record_batch([
                pa.array([g for g, _ in found], pa.int64()), pa.array([len(x) for _, x in found], pa.int64()),
                pa.array([_block(np.diff(keys[x], prepend=0)) for _, x in found], pa.binary()),
                pa.array([_block(values[x]) for _, x in found], pa.binary())], names=["group", "size", "steps", "values"])
        for batch in batches:
            parts.append(tuple(batch.column(c).to_numpy() for c in ("key", "value")))
            held += batch.num_rows
            if held > HELD:
                yield blocks()
                parts, held = [], 0
        if parts:
            yield blocks()
    return run


def _score_rare(blocks: pa.Table, rows: pa.Table) -> pa.Table:
    """For each chunk, what one group of rare rows gives its texts; scores so far pass through.

    An even number is twice a text's place, with the sum of its rows' values; an odd one
    is one more than that, with the count of one of its words.
    """
    keys, values = [np.zeros(0, np.int64)], [np.zeros(0)]
    for size, steps_, found in zip(*(rows.column(c) for c in ("size", "steps", "values"))):
        keys.append(np.cumsum(_unblock(steps_.as_py(), size.as_py())))
        values.append(_unblock(found.as_py(), size.as_py()).view(np.float64))
    keys, values = np.concatenate(keys), np.concatenate(values)
    order = np.argsort(keys)
    keys, values, out = keys[order], values[order], []
    for chunk, size, steps_, places, scores in zip(*(blocks.column(c) for c in ("chunk", "size", "steps", "places", "scores"))):
        if scores.is_valid:
            out.append((chunk.as_py(), None, None, None, scores.as_py()))
            continue
        asked, place = np.cumsum(_unblock(steps_.as_py(), size.as_py())), _unblock(places.as_py(), size.as_py())
        found, value = _look_up(asked, keys, values)
        word = found & (asked < 0)
        after = np.flatnonzero((asked >= 0) & (asked & _WORD != _REST))
        of_state, rest = _look_up(asked[after] & ~_WORD, keys, values)
        found[after] |= of_state
        value[after] += rest
        row = found & (asked >= 0)
        texts, at = np.unique(place[row], return_inverse=True)
        numbers = np.concatenate([2 * texts, 2 * np.sort(place[word]) + 1])
        if len(numbers):
            sums = np.concatenate([np.bincount(at, value[row], len(texts)), value[word][np.argsort(place[word], kind="stable")]])
            out.append((chunk.as_py(), len(numbers), _block(np.diff(numbers, prepend=0)), _block(sums), None))
    kinds = {"chunk": pa.int64(), "size": pa.int64(), "steps": pa.binary(), "sums": pa.binary(), "scores": pa.binary()}
    return pa.table({name: pa.array([x[i] for x in out], kind) for i, (name, kind) in enumerate(kinds.items())})


def _add_up(blocks: pa.Table) -> pa.Table:
    """The whole scores of one chunk's texts."""
    numbers, sums = [np.zeros(0, np.int64)], [np.zeros(0)]
    for size, steps_, values, packed in zip(*(blocks.column(c) for c in ("size", "steps", "sums", "scores"))):
        if packed.is_valid:
            scores = pa.ipc.open_stream(packed.as_buffer()).read_all()
        else:
            numbers.append(np.cumsum(_unblock(steps_.as_py(), size.as_py())))
            sums.append(_unblock(values.as_py(), size.as_py()).view(np.float64))
    numbers, sums = np.concatenate(numbers), np.concatenate(sums)
    word, place = numbers & 1 == 1, numbers >> 1
    known, base, score = (scores.column(c).to_numpy() for c in ("n_known", "base_score", "score"))
    more = np.bincount(place[word], np.log10(2 * sums[word] + 1), len(scores))  # against a count of 0
    known = known + np.bincount(place[word], minlength=len(scores))
    score = score + more + np.bincount(place[~word], sums[~word], len(scores))
    return pa.table([scores.column("doc_id"), scores.column("n_tokens"), pa.array(known), pa.array(base + more), pa.array(score)],
                    names=scores.column_names)


def _least_count(rows: DataFrame, room: int) -> int:
    """The least ``n`` from which at most ``room`` rows have it, or a little more.

    Counts are looked at in ranges an eighth wide or less, so the driver gets a few hundred rows.
    """
    width = F.greatest(F.floor(F.log2("n")) - 3, F.lit(0)).cast("int")
    low = F.floor(F.col("n") / F.pow(F.lit(2.0), width)) * F.pow(F.lit(2.0), width)
    least = 1 << 62
    for r in sorted(rows.groupBy(low.cast("long").alias("low")).count().collect(), reverse=True):
        room -= r["count"]
        if room < 0:
            return least
        least = r.low
    return 1


def _table(rows: DataFrame, value: str) -> tuple[np.ndarray, np.ndarray]:
    """Keys in order, with their values."""
    table = rows.select("key", value).toArrow()
    keys = table.column("key").to_numpy()
    order = np.argsort(keys)
    return keys[order], table.column(value).to_numpy()[order]


def learn_root(vocabulary: DataFrame, texts: int) -> tuple[Root, int, int, float]:
    """The root from the words' counts, the least count of its words, all tokens and all smoothed counts."""
    words, kinds = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n")).first()
    least = _least_count(vocabulary, TABLE_WORDS)
    hashes, n = _table(vocabulary.filter(F.col("n") >= least), "n")
    total = words + texts + 0.5 * (kinds + (texts > 0) + 1)
    order = np.argsort(-n, kind="stable")
    symbols = np.empty(len(n), np.int32)
    symbols[order] = np.arange(2, len(n) + 2)
    n = np.concatenate([[0, texts], n[order], [words - n.sum()]]).astype(np.int64)
    p = (n + 0.5) / total
    p[-1] = (n[-1] + 0.5 * (kinds - len(hashes) + 1)) / total
    return Root((hashes, symbols), n, p, np.ones(len(n))), least, int(words + texts), float(total)


def learn_tree(training: DataFrame, root: Root) -> DataFrame:
    """All states, ``key, n, value``; also sets what the states of one word leave to ``root``."""
    context = training.sparkSession.sparkContext
    groups = int(root.n.sum()) // GROUP + 16
    own = _Sent(context, root.words)

    def stored(rows: DataFrame) -> DataFrame:
        return stage(rows, work_folder(training.sparkSession, "suffix-tree"))

    def counted(frequent: np.ndarray, length: int) -> DataFrame:
        sent = _Sent(context, frequent)
        blocks = training.mapInArrow(_count_grams(own, groups, sent, length), "group long, size long, steps binary, counts binary")
        out = stored(blocks.groupBy("group").applyInArrow(_merge_grams, "key long, n long"))
        sent.destroy()
        return out

    def grown(counts: DataFrame, *shorter: tuple[DataFrame, DataFrame]) -> DataFrame:
        sent = _Sent(context, (root.n, root.p, root.rest))
        out = stored(grow(counts, sent, groups, *shorter))
        sent.destroy()
        return out
    pairs = counted(root.n >= MIN_COUNT, 1)
    one = grown(pairs)
    symbol = F.col("key").bitwiseAND(_WORD)
    states, rest = _table(one.filter(symbol == _REST), "value")  # one a symbol at most
    root.rest[states >> BITS] = 10 ** rest
    pairs = pairs.filter((F.col("n") >= MIN_COUNT) & (symbol != _END))
    two = counted(_bit_map(pairs), 2)
    own.destroy()
    shares = one.filter(symbol != _REST)
    return shares.unionAll(grown(two, (pairs, shares)))


def score_texts(documents: DataFrame, training: DataFrame) -> DataFrame:
    """Log10 probabilities of whole texts under the tree and under its root alone.

    Both learn from ``training`` (``text``).  Tokens are words in lower case (A-Z
    only) and one end per text.  Returns ``doc_id``, ``n_tokens``, ``n_known``
    (tokens seen in training), ``train_tokens``, ``base_score`` (word frequency, half an
    occurrence added to each known word and to all others together) and
    ``score``, one row per input row.  Null texts count as empty: one end.  Long texts are
    scored whole, each by one task.  Without training every token is unknown and scores 0.
    Other columns are ignored.
    """
    spark = documents.sparkSession
    context = spark.sparkContext
    training = training.select(F.coalesce("text", F.lit("")).alias("text"))
    vocabulary = stage(training.mapInArrow(_count_words, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")),
                       work_folder(spark, "vocabulary"))
    texts = training.count()
    root, least_word, n_train, total = learn_root(vocabulary, texts)
    tree = learn_tree(training, root)
    least = _least_count(tree, TABLE_GRAMS)
    is_state = F.col("key").bitwiseAND(_WORD) == _REST
    frequent = _Sent(context, tuple(_table(tree.filter((F.col("n") >= least) & kind), "value") for kind in (is_state, ~is_state)))
    rare = tree.filter(F.col("n") < least)
    n = root.n.copy()
    n[-1] = 0
    own, rare_keys = _Sent(context, root.words), _Sent(context, _bit_map(rare))
    symbols = _Sent(context, (np.log10(n + 0.5) - np.log10(total), np.log10(root.rest)))

    kind = documents.schema["doc_id"].dataType
    groups = n_train // RARE_GROUP + 16
    others = vocabulary.filter(F.col("n") < least_word).select(
        F.col("key").bitwiseOR(F.lit(int(_OTHER_WORD))).alias("key"), F.col("n").cast("double").alias("value"))
    rare = rare.select("key", "value").unionAll(others).mapInArrow(
        _rare_blocks(frequent, groups), "group long, size long, steps binary, values binary")
    blocks = documents.select("doc_id", "text").mapInArrow(
        _score_frequent(to_arrow_type(kind), own, symbols, frequent, rare_keys, groups, least > MIN_COUNT),
        "blocks array<struct<group:long,size:long,steps:binary,places:binary,scores:binary>>").select(
        F.monotonically_increasing_id().alias("chunk"), "blocks").select("chunk", F.inline("blocks"))
    sums = blocks.groupBy("group").cogroup(rare.groupBy("group")).applyInArrow(
        _score_rare, "chunk long, size long, steps binary, sums binary, scores binary")
    return sums.groupBy("chunk").applyInArrow(
        _add_up, f"doc_id {kind.simpleString()}, n_tokens long, n_known long, base_score double, score double").select(
        "doc_id", "n_tokens", "n_known", F.lit(n_train).cast("long").alias("train_tokens"), "base_score", "score")


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scores of every document; a fifth of the documents, by a hash of the id, teach nothing."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1, F.lit(False))
    return score_texts(documents, documents.filter(~held_out)).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")

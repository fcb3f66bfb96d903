"""Text probabilities from a hierarchical Pitman-Yor language model.

Words are drawn in a Chinese-restaurant franchise.  Every preceding word is a *context
restaurant* whose dishes are the words that follow it; all of them share a parent
that knows no context and serves every word of the training texts, and one dish for
unknown words.

The seating is sampled by Gibbs sweeps: in each, all customers of a dish leave and are
seated anew one after another, given everybody else, and a Metropolis-Hastings step
decides between the old and the new seating.  Beyond the first 64, customers come in
groups of a 64th of those seated.  Dishes are sampled in parallel, given the other
tables and the parent of the sweep before, so a frequent context is spread over
tasks.  A single customer always has one table and is not sampled.  Probabilities
are averaged over the last sweeps.

Texts are kept as blocks of word numbers.  Words and pairs are dealt to parts, one for
every ``KNOWN_SHARE`` tokens, which count and seat them; blocks and parts exchange
packed numbers instead of a row for each pair, since most pairs occur once.  The pairs
of a frequent context are spread over parts.  Words are told apart by 64-bit hashes.

Defined results: a null text is only its end; equal rows get equal scores; a null id is
never held out; an empty training set leaves uniform probabilities.  Every random draw
follows from its context, word, customer and sweep, so the same documents get the same
scores however they are dealt to tasks.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import RDD, StorageLevel, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devicelake.llm.bagminhash import mix
from devicelake.session import new_work_dir

#: Tokens for each part of the words and pairs.
KNOWN_SHARE = 1 << 21
DISCOUNT, STRENGTH = 0.8, 1.0
SWEEPS, AVERAGED = 6, 4
#: The end of a text, as a word's hash.
END = np.int64(0)


# ---------------------------------------------------------------- seating

def draws(keys: np.ndarray, customers: np.ndarray) -> np.ndarray:
    """A uniform number for each key (row) and customer (column), always the same for the same two."""
    mixed = mix(keys[:, None] + customers.astype(np.uint64)[None, :] * np.uint64(0x9E3779B97F4A7C15))
    return (mixed >> np.uint64(11)).astype(np.float64) * 2.0 ** -53


def seat(customers: np.ndarray, base: np.ndarray, others: np.ndarray, discount: float, strength: float, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Seat the customers of each dish from an empty room; tables per dish, and the log weight of the seating for the acceptance step.

    ``base`` is the parent's probability of each dish, ``others`` the tables of other dishes, ``keys`` seed each dish's draws.
    """
    tables, weight, seated = np.ones(len(customers)), np.zeros(len(customers)), 1
    live = np.flatnonzero(customers > 1)
    while len(live):
        arriving = seated + np.arange(max(1, seated // 64))
        group = np.minimum(len(arriving), customers[live] - seated)
        new = (strength + discount * (others[live] + tables[live])) * base[live]
        total = new + seated - discount * np.minimum(tables[live], seated)
        opens = (draws(keys[live], arriving) < (new / total)[:, None]) & (arriving < customers[live][:, None])
        tables[live] += np.count_nonzero(opens, axis=1)
        weight[live] += group * np.log(total)
        seated += len(arriving)
        live = live[customers[live] > seated]
    return tables, weight


def sweep(customers: np.ndarray, base: np.ndarray, others: np.ndarray, tables: np.ndarray, weight: np.ndarray, discount: float, strength: float, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One Gibbs sweep over dishes."""
    new_tables, new_weight = seat(customers, base, others, discount, strength, keys)
    take = np.log(draws(keys, np.zeros(1))[:, 0] + 2.0 ** -54) < new_weight - weight
    return np.where(take, new_tables, tables), np.where(take, new_weight, weight)


# ---------------------------------------------------------------- words

def coded_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the distinct tokens, the end first; all tokens as places among these, each text closed by its end; and the number of tokens of each text."""
    lists = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    flat = lists.flatten()
    full = pc.not_equal(flat, "")
    row = np.repeat(np.arange(len(texts)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))[full.to_numpy(zero_copy_only=False)]
    coded = flat.filter(full).dictionary_encode()
    hashes = np.array([xxhash.xxh3_64_intdigest(w) | 1 for w in coded.dictionary.cast(pa.binary()).to_pylist()], np.uint64).view(np.int64)
    counts = np.bincount(row, minlength=len(texts))
    codes = coded.indices.to_numpy(zero_copy_only=False) + 1
    return np.concatenate([[END], hashes]), np.insert(codes, np.cumsum(counts), 0), counts + 1


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens, each text closed by its end, and the number of tokens of each text."""
    hashes, codes, counts = coded_tokens(texts)
    return hashes[codes], counts


def _before(words: np.ndarray, counts: np.ndarray, end: np.int64 = END) -> np.ndarray:
    """The token before each; the end before a text's first."""
    before = np.roll(words, 1)
    before[np.cumsum(counts) - counts] = end
    return before


def _pieces(batches: Iterator[pa.RecordBatch], rows: int = 2000) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(0, batch.num_rows, rows):
            yield batch.slice(i, rows)


def _pair(before: np.ndarray, words: np.ndarray) -> np.ndarray:
    """One hash for each word and the one before it."""
    b = before.view(np.uint64)
    return ((b << np.uint64(21)) | (b >> np.uint64(43))).view(np.int64) ^ words


def pair_counts(marked: DataFrame) -> DataFrame:
    """``before, word`` (hashes) of all pairs, and how often each stands in training texts (``customers``) and in all (``n``)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _pieces(batches, 20_000):
            words, counts = tokens(batch.column("text"))
            before = _before(words, counts)
            training = np.repeat(~batch.column("held_out").to_numpy(zero_copy_only=False).astype(bool), counts)
            _, first, at, n = np.unique(_pair(before, words), return_index=True, return_inverse=True, return_counts=True)
            customers = np.bincount(at, training, len(first)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (before[first], words[first], customers, n)], names=["before", "word", "customers", "n"])

    counted = marked.select("text", "held_out").mapInArrow(count, "before bigint, word bigint, customers bigint, n bigint")
    return counted.groupBy("before", "word").agg(F.sum("customers").alias("customers"), F.sum("n").alias("n"))


# ---------------------------------------------------------------- packed numbers

def pack(values: np.ndarray) -> bytes:
    """Whole numbers, compressed byte by byte: small ones take few bits."""
    values = np.ascontiguousarray(values, np.int64)
    width = 8 if len(values) and values.min() < 0 else max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8)[:, :width].T)
    return len(values).to_bytes(8, "little") + bytes([width]) + pa.Codec("zstd", 1).compress(planes, asbytes=True)


def unpack(packed: bytes) -> np.ndarray:
    n, width = int.from_bytes(packed[:8], "little"), packed[8]
    values = np.zeros((n, 8), np.uint8)
    if n:
        values[:, :width] = np.frombuffer(pa.Codec("zstd").decompress(packed[9:], n * width), np.uint8).reshape(width, n).T
    return values.view(np.int64).ravel()


def _steps(ascending: np.ndarray) -> bytes:
    return pack(np.diff(ascending, prepend=ascending.dtype.type(0)).view(np.int64))


def _from_steps(packed: bytes) -> np.ndarray:
    return np.cumsum(unpack(packed))


def _deal(to: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each part that occurs in ``to``, with the positions dealt to it in their order."""
    order = np.argsort(to.astype(np.uint16) if to.max(initial=0) < 1 << 16 else to, kind="stable")  # short numbers sort faster
    parts, first = np.unique(to[order], return_index=True)
    return zip(parts.tolist(), np.split(order, first[1:]), strict=True) if len(to) else iter(())


def _home(part: int) -> int:
    return part


# ---------------------------------------------------------------- blocks of text

def _block(words: np.ndarray, codes: np.ndarray, before: np.ndarray | None, times: np.ndarray, about: pa.RecordBatch) -> tuple:
    """Tokens as places in the block's own list of words, the most frequent first; ``before`` is given where it is not the token before."""
    order = np.argsort(-np.bincount(codes, minlength=len(words)))
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, about.schema) as out:
        out.write_batch(about)
    return pack(words[order]), pack(place[codes]), None if before is None else pack(place[before]), pack(times), sink.getvalue().to_pybytes()


BLOCK = "home int, id bigint, words binary, codes binary, before binary, times binary, about binary"


def _blocks(rows: DataFrame, make: Callable[[pa.RecordBatch], tuple], path: str) -> tuple[RDD, int]:
    """Blocks of the rows, spread over partitions, and the number of these.

    They are stored first, so that a task that is run again finds the same rows in a block.
    """
    homes = max(rows.rdd.getNumPartitions(), rows.sparkSession.sparkContext.defaultParallelism)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        for i, piece in enumerate(_pieces(batches)):
            row = ((task + i) % homes, (task << 32) + i, *make(piece))
            yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, [pa.int32(), pa.int64(), *[pa.binary()] * 5], strict=True)],
                                             names=["home", "id", "words", "codes", "before", "times", "about"])

    rows.mapInArrow(run, BLOCK).write.option("compression", "none").parquet(path)
    return rows.sparkSession.read.schema(BLOCK).parquet(path).rdd.map(lambda r: (r[0], ("block", r[1], *map(_bytes, r[2:])))).partitionBy(homes, _home), homes


def _bytes(x: bytearray | None) -> bytes | None:
    return None if x is None else bytes(x)


def _text_block(batch: pa.RecordBatch) -> tuple:
    words, codes, counts = coded_tokens(batch.column("text"))
    training = np.repeat(~batch.column("held_out").to_numpy(zero_copy_only=False).astype(bool), counts)
    about = pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("held_out"), pa.array(counts)], names=["doc_id", "held_out", "n_tokens"])
    return _block(words, codes, None, training, about)


def _pair_block(batch: pa.RecordBatch) -> tuple:
    before, word, customers = (batch.column(c).to_numpy() for c in ("before", "word", "customers"))
    words, codes = np.unique(np.concatenate([before, word]), return_inverse=True)
    return _block(words, codes[len(before):], codes[:len(before)], customers, pa.RecordBatch.from_arrays([pa.array(_pair(before, word)), batch.column("n")], names=["pair", "n"]))


def _links(block: tuple, parts: int) -> tuple[np.ndarray, ...]:
    """A block's distinct pairs by the numbers of their words: places of both words, customers, the part that counts them; and each token's pair."""
    _, _, numbers, spread, codes, before, times, about = block
    numbers, spread, codes, times = map(unpack, (numbers, spread, codes, times))
    if before is None:
        counts = pa.ipc.open_stream(about).read_all().column("n_tokens").to_numpy()
        before = _before(codes, counts, codes[-1])
    else:
        before = unpack(before)
    pairs = numbers[before] << 32 | numbers[codes]
    order = np.argsort(pairs)
    fresh = np.diff(pairs[order], prepend=-1) != 0
    first = np.flatnonzero(fresh)
    at = np.empty_like(order)
    at[order] = np.cumsum(fresh) - 1
    before, word = before[order[first]], codes[order[first]]
    # a frequent context is dealt to several parts by the words that follow it
    part = (numbers[before] + numbers[word] // parts % (spread[before] + 1)) % parts
    return numbers, before, word, np.add.reduceat(times[order], first), part, at


# ---------------------------------------------------------------- the model
#
# Words and pairs live in ``parts`` partitions.  Blocks, words and pairs send each other packed
# numbers; an answer has the order of the question.

def _ask_numbers(parts: int) -> Callable:
    def run(item: tuple) -> Iterator[tuple]:
        home, (_, block, words, codes, _, times, _) = item
        words, codes = unpack(words).view(np.uint64), unpack(codes)
        n, customers = np.bincount(codes, minlength=len(words)), np.bincount(codes, unpack(times), len(words)).astype(np.int64)
        order = np.argsort(words)
        for part, at in _deal((words[order] % np.uint64(parts)).astype(np.int64)):
            at = order[at]
            yield part, (home, block, _steps(words[at]), pack(customers[at]), pack(n[at]))
    return run


def _number(items: Iterator[tuple]) -> Iterator[tuple]:
    """The words of a part: how often each stands in training texts and in all, and where each block's words are among them."""
    items = list(items)
    if items:
        lists = [_from_steps(m[2]).view(np.uint64) for _, m in items]
        known, at = np.unique(np.concatenate(lists), return_inverse=True)
        c, n = (np.bincount(at, np.concatenate([unpack(m[i]) for _, m in items])).astype(np.int64) for i in (3, 4))
        places = np.split(at, np.cumsum([len(x) for x in lists])[:-1])
        yield items[0][0], ("words", pack(c), pack(n), [(m[0], m[1], _steps(p)) for (_, m), p in zip(items, places, strict=True)])


def _tell_numbers(item: tuple) -> Iterator[tuple]:
    part, (_, _, n, blocks) = item
    spread = unpack(n) * 8 // KNOWN_SHARE
    for home, block, at in blocks:
        yield home, ("told", block, part, at, pack(spread[_from_steps(at)]))


def _numbered(parts: int) -> Callable:
    """Blocks with their words' numbers in place of the words."""
    def run(items: Iterator[tuple]) -> Iterator[tuple]:
        blocks, told = _sorted_out(items)
        for home, (_, block, words, codes, before, times, about) in blocks:
            words = unpack(words).view(np.uint64)
            numbers, spread = np.empty(len(words), np.int64), np.empty(len(words), np.int64)
            order = np.argsort(words)
            answers = {m[2]: m for m in told[block]}
            for part, at in _deal((words[order] % np.uint64(parts)).astype(np.int64)):
                _, _, _, places, wide = answers[part]
                numbers[order[at]], spread[order[at]] = _from_steps(places) * parts + part, unpack(wide)
            yield home, ("block", block, pack(numbers), pack(spread), codes, before, times, about)
    return run


def _sorted_out(items: Iterator[tuple]) -> tuple[list[tuple], dict[int, list[tuple]]]:
    """The blocks of a partition, and the messages to each."""
    blocks, messages = [], defaultdict(list)
    for home, m in items:
        if m[0] == "block":
            blocks.append((home, m))
        else:
            messages[m[1]].append(m)
    return blocks, messages


def _send_pairs(parts: int) -> Callable:
    def run(item: tuple) -> Iterator[tuple]:
        home, block = item
        numbers, before, word, customers, part, _ = _links(block, parts)
        for to, at in _deal(part):
            yield to, (home, block[1], _steps(numbers[before[at]]), pack(numbers[word[at]]), pack(customers[at]))
    return run


def _count(items: Iterator[tuple]) -> Iterator[tuple]:
    """The pairs of a part: customers of all, the words of those with several, and where each block's pairs are among them."""
    items = list(items)
    if items:
        lists = [_from_steps(m[2]) << 32 | unpack(m[3]) for _, m in items]
        pairs, at = np.unique(np.concatenate(lists), return_inverse=True)
        customers = np.bincount(at, np.concatenate([unpack(m[4]) for _, m in items])).astype(np.int64)
        places = np.split(at, np.cumsum([len(x) for x in lists])[:-1])
        several = pairs[customers > 1]
        yield items[0][0], ("pairs", pack(customers), _steps(several >> 32), pack(several & 0xFFFFFFFF),
                            [(m[0], m[1], _steps(p)) for (_, m), p in zip(items, places, strict=True)])


def _first_seats(item: tuple) -> tuple:
    part, (_, customers, before, word, _) = item
    customers = unpack(customers)
    customers = customers[customers > 1]
    return part, ("seats", before, word, pack(customers), pack(np.ones_like(customers)), np.full(len(customers), -np.inf), pack(np.zeros_like(customers)))


def _words_in(before: np.ndarray, word: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray, list[tuple[int, np.ndarray]]]:
    """The words of a part's pairs: places of both words of each pair, and the words that each part answers for."""
    words, at = np.unique(np.concatenate([before, word]), return_inverse=True)
    return words, at, list(_deal(words % parts))


def _send_tables(parts: int) -> Callable:
    """To the parts of the words: by how much the tables of a context, and those that serve a word, are fewer than the customers."""
    def run(item: tuple) -> Iterator[tuple]:
        part, (_, before, word, customers, tables, _, _) = item
        words, at, asked = _words_in(_from_steps(before), unpack(word), parts)
        shared = unpack(customers) - unpack(tables)
        as_context, as_word = (np.bincount(x, shared, len(words)).astype(np.int64) for x in np.split(at, 2))
        for to, places in asked:
            yield to, ("tables", part, _steps(words[places] // parts), pack(as_context[places]), pack(as_word[places]))
    return run


def _seat_parent(turn: int, parts: int, v: int, parent_tables: float) -> Callable:
    """Sum up the tables of the contexts, which are the parent's customers, and seat these."""
    def run(items: Iterator[tuple]) -> Iterator[tuple]:
        items = list(items)
        states, messages = ([x for x in items if (x[1][0] == "tables") == told] for told in (False, True))
        for part, (_, c, state, weight, past, _) in states:
            c = unpack(c)
            taken, guests = c.copy(), c.copy()
            for _, (_, _, at, as_context, as_word) in messages:
                at = _from_steps(at)
                taken[at] -= unpack(as_context)
                guests[at] -= unpack(as_word)
            before, tables = unpack(state).reshape(2, -1)
            if turn:
                keys = mix(mix((np.arange(len(c)) * parts + part).astype(np.uint64) + np.uint64(1 << 63)) + np.uint64(turn))
                # the old seating is no choice once the number of customers has changed
                new, weight = sweep(guests, np.full(len(c), 1 / (v + 1)), parent_tables - tables, tables, np.where(guests == before, weight, -np.inf), DISCOUNT, STRENGTH, keys)
                tables = np.where(c > 0, new, 0).astype(np.int64)
            if turn > SWEEPS - AVERAGED:
                past = [*past, pack(np.concatenate([c - taken, c - guests, guests - tables]))]
            yield part, ("words", pack(c), pack(np.concatenate([guests, tables])), weight, past,
                         [(m[1], m[2], pack(np.concatenate([taken[at], guests[at], tables[at]]))) for _, m in messages for at in [_from_steps(m[2])]])
    return run


def _totals(item: tuple) -> np.ndarray:
    return unpack(item[1][2]).reshape(2, -1).sum(1)


def _answer_tables(item: tuple) -> Iterator[tuple]:
    part, (*_, answers) = item
    for to, _, numbers in answers:
        yield to, ("told", part, numbers)


def _seat_pairs(turn: int, parts: int, new: float, served: float) -> Callable:
    """A sweep over the pairs of a part, given the other tables of their contexts and the parent."""
    def run(items: Iterator[tuple]) -> Iterator[tuple]:
        items = list(items)
        answers = {m[1]: m[2] for _, m in items if m[0] == "told"}
        for part, (_, before, word, customers, tables, weight, total) in (x for x in items if x[1][0] == "seats"):
            b, w, old = _from_steps(before), unpack(word), unpack(tables)
            words, at, asked = _words_in(b, w, parts)
            told = np.empty((3, len(words)), np.int64)
            for to, places in asked:
                told[:, places] = unpack(answers[to]).reshape(3, -1)
            (taken, guests, parents), (at_b, at_w) = told, np.split(at, 2)
            base = (guests - DISCOUNT * parents + new) / served if turn > 1 else np.full(len(words), 1 / served)
            keys = mix(mix((b << 32 | w).view(np.uint64)) + np.uint64(turn))
            tables, weight = sweep(unpack(customers), base[at_w], taken[at_b] - old, old, weight, DISCOUNT, STRENGTH, keys)
            tables = tables.astype(np.int64)
            yield part, ("seats", before, word, customers, pack(tables), weight, pack(unpack(total) + tables) if turn > SWEEPS - AVERAGED else total)
    return run


def _tell_pairs(items: Iterator[tuple]) -> Iterator[tuple]:
    """To the blocks: customers of their pairs, and by how much the tables of the last sweeps are fewer."""
    found = {m[0]: (part, m) for part, m in items}
    if found:
        part, (_, customers, _, _, blocks) = found["pairs"]
        customers = unpack(customers)
        shared = np.zeros_like(customers)
        shared[customers > 1] = customers[customers > 1] * AVERAGED - unpack(found["seats"][1][6])
        for home, block, at in blocks:
            at = _from_steps(at)
            yield home, ("pairs", block, part, pack(customers[at]), pack(shared[at]))


def _tell_words(items: Iterator[tuple]) -> Iterator[tuple]:
    """To the blocks: how often each word stands in training texts, and its tables in the last sweeps."""
    routes, state = None, None
    for part, m in items:
        if len(m) == 4:
            routes = m[3]
        else:
            state = part, np.vstack([unpack(m[1])[None, :], *[unpack(p).reshape(3, -1) for p in m[4]]])
    for home, block, at in routes or []:
        yield home, ("words", block, state[0], pack(state[1][:, _from_steps(at)].ravel()))


def _log_probabilities(parts: int, n: int, v: int, parents: list[tuple[float, float]], finish: Callable[..., pa.RecordBatch]) -> Callable:
    """Per block what ``finish`` makes of its tokens: whether each is known, its base and its score."""
    def run(items: Iterator[tuple]) -> Iterator[tuple]:
        blocks, told = _sorted_out(items)
        for _, block in blocks:
            numbers, before, word, _, part, at = _links(block, parts)
            answers = {m[0:1] + m[2:3]: m[3:] for m in told.pop(block[1])}
            facts = np.empty((1 + 3 * AVERAGED, len(numbers)), np.int64)
            order = np.argsort(numbers)
            for p, places in _deal(numbers[order] % parts):
                facts[:, order[places]] = unpack(answers["words", p][0]).reshape(len(facts), -1)
            customers, shared = np.empty(len(word), np.int64), np.empty(len(word), np.int64)
            for p, places in _deal(part):
                customers[places], shared[places] = map(unpack, answers["pairs", p])
            c = facts[0]
            value = (customers - DISCOUNT * (customers - shared / AVERAGED)) / (STRENGTH + c[before])
            for (new, served), (fewer, absent, joined) in zip(parents, facts[1:].reshape(AVERAGED, 3, -1), strict=True):
                share = (STRENGTH + DISCOUNT * (c - fewer)) / (STRENGTH + c)
                guests = c - absent
                value += share[before] * ((guests - DISCOUNT * (guests - joined) + new) / served)[word] / AVERAGED
            base = np.log10((c + 0.5) / (n + 0.5 * (v + 1)))
            batch = finish(pa.ipc.open_stream(block[7]).read_all().combine_chunks().to_batches()[0], (c > 0)[word][at], base[word][at], np.log10(value)[at], n)
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema) as out:
                out.write_batch(batch)
            yield (sink.getvalue().to_pybytes(),)
    return run


def _scored(rows: DataFrame, make: Callable[[pa.RecordBatch], tuple], finish: Callable[..., pa.RecordBatch], schema: str, path: str) -> DataFrame:
    """Sample the franchise of all pairs in the rows' blocks, and store what ``finish`` makes of each block."""
    spark, kept = rows.sparkSession, []

    def keep(rdd: RDD) -> RDD:
        kept.append(rdd.persist(StorageLevel.MEMORY_AND_DISK))
        return rdd

    texts, homes = _blocks(rows, make, f"{path}/blocks")
    size = texts.map(lambda x: int.from_bytes(x[1][3][:8], "little")).sum()
    parts = size // KNOWN_SHARE + 1
    there = lambda rdd, to=parts: rdd.partitionBy(to, _home)
    by_part = lambda rdd, step: keep(rdd.mapPartitions(step, preservesPartitioning=True))

    words = by_part(there(texts.flatMap(_ask_numbers(parts))), _number)
    blocks = texts.union(there(words.flatMap(_tell_numbers), homes)).mapPartitions(_numbered(parts), preservesPartitioning=True)
    pairs = by_part(there(blocks.flatMap(_send_pairs(parts))), _count)
    seats = pairs.map(_first_seats, preservesPartitioning=True)

    def first(item: tuple) -> tuple:
        c = unpack(item[1][1])
        return item[0], ("state", item[1][1], pack(np.concatenate([np.zeros_like(c), c > 0])), np.full(len(c), -np.inf), [], [])

    state = words.map(first, preservesPartitioning=True)
    counts = words.map(lambda x: unpack(x[1][1])).map(lambda c: np.array([c.sum(), np.count_nonzero(c)]))
    n, v = map(int, counts.fold(np.zeros(2, np.int64), add))
    new, served, parent_tables, parents = 0.0, v + 1.0, float(v), []
    for turn in range(SWEEPS + 1):
        old = kept[2:]  # the sweep before
        if turn:
            seats = by_part(seats.union(there(state.flatMap(_answer_tables))), _seat_pairs(turn, parts, new, served))
        state = by_part(state.union(there(seats.flatMap(_send_tables(parts)))), _seat_parent(turn, parts, v, parent_tables))
        guests, tables = (float(x) for x in state.map(_totals).fold(np.zeros(2, np.int64), add))
        for rdd in old:
            kept.remove(rdd.unpersist())
        if turn:
            parent_tables, new, served = tables, (STRENGTH + DISCOUNT * tables) / (v + 1), STRENGTH + guests
        if turn > SWEEPS - AVERAGED:
            parents.append((new, served))

    answers = pairs.union(seats).mapPartitions(_tell_pairs).union(words.union(state).mapPartitions(_tell_words))
    done = blocks.union(there(answers, homes)).mapPartitions(_log_probabilities(parts, n, v, parents, finish))

    def unfold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for stream in batch.column(0):
                yield from pa.ipc.open_stream(stream.as_buffer())

    spark.createDataFrame(done, "block binary").mapInArrow(unfold, schema).write.option("compression", "zstd").parquet(f"{path}/scores")
    for rdd in kept:
        rdd.unpersist()
    return spark.read.schema(schema).parquet(f"{path}/scores")


def pair_scores(pairs: DataFrame, path: str) -> DataFrame:
    """Sample the franchise; per pair its hash, ``n``, whether the word is ``known``, and the log probabilities of word (``b``) and pair (``s``)."""
    def finish(about: pa.RecordBatch, known: np.ndarray, b: np.ndarray, s: np.ndarray, _: int) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([*about.columns, pa.array(known), pa.array(b), pa.array(s)], names=["pair", "n", "known", "b", "s"])

    return _scored(pairs.select("before", "word", "customers", "n"), _pair_block, finish, "pair bigint, n bigint, known boolean, b double, s double", path)


def score(documents: DataFrame, held_out: str = "coalesce(crc32(cast(doc_id AS string)) % 5 = 1, false)") -> DataFrame:
    """Learn from the documents that are not held out, and score all."""
    def finish(about: pa.RecordBatch, known: np.ndarray, b: np.ndarray, s: np.ndarray, n: int) -> pa.RecordBatch:
        counts = about.column("n_tokens").to_numpy()
        sums = [np.add.reduceat(x, np.cumsum(counts) - counts) for x in (known.astype(np.int64), b, s)]
        return pa.RecordBatch.from_arrays([*about.columns, pa.array(sums[0]), pa.array(np.full(len(counts), n)), pa.array(sums[1]), pa.array(sums[2])],
                                          names=["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    marked = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.expr(held_out).alias("held_out"))
    return _scored(marked, _text_block, finish, "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double",
                   new_work_dir(documents.sparkSession, "pitman-yor"))

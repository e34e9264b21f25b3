"""Main text of web pages: a recurrent labeller reads a page's blocks and keeps those of the article.

Each text block is described by its tag path and its hashed words.  A bidirectional LSTM runs over the
blocks of the whole page, so each one is judged by what comes before and after it.  The labeller is trained
on made-up pages of many layouts, a few seconds' work that does not grow with the table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import chain
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopworks.llm.page_blocks import MARK, Block, PageMaker, split_blocks
from shopworks.llm.tables import read_table

#: Hash buckets and vector sizes of tag paths and words, plain figures of a block, and LSTM cells each way.
PATHS, PATH_SIZE, WORDS, WORD_SIZE, FIGURES, CELLS = 1024, 16, 4096, 8, 4, 16
#: Made-up pages, passes over them, pages per step, and step size.
PAGES, EPOCHS, STEP_PAGES, STEP_SIZE = 1500, 6, 32, 0.01
#: Blocks, with filling, that are labelled at a time, and words whose buckets a worker remembers.
MOST_CELLS, MOST_WORDS = 1 << 15, 1 << 18


class _Buckets(dict):
    """Bucket of each word, remembered."""

    def __missing__(self, word: str) -> int:
        self[word] = crc32(word.encode("utf-8", "surrogatepass")) % WORDS
        return self[word]


_buckets = _Buckets()
_paths: dict[tuple, list[int]] = {}


def _path_buckets(path: tuple[tuple[str, ...], ...]) -> list[int]:
    """Buckets of all tags and names on a path, and again of the innermost two elements."""
    if path not in _paths:
        if len(_paths) > MOST_WORDS:
            _paths.clear()
        names = {f"{i and '.'}{name}" for element in path for i, name in enumerate(element)}
        names |= {f"{place}>{name}" for place, element in enumerate(path[:-3:-1]) for name in element}
        _paths[path] = [crc32(x.encode()) % PATHS for x in sorted(names)] or [0]
    return _paths[path]


def _figures(block: Block) -> tuple[float, ...]:
    return min(len(block.text), 2000) ** 0.5 / 20, block.linked, float(block.text[-1] in ".!?…。"), 1.0


def _means(table: np.ndarray, rows: Sequence[Sequence], bucket: Callable = int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Mean of the table's rows for each list (none may be empty), with the flat buckets and the lists' sizes."""
    sizes = np.fromiter(map(len, rows), np.int64, len(rows))
    flat = np.fromiter(map(bucket, chain.from_iterable(rows)), np.int64, int(sizes.sum()))
    return np.add.reduceat(table[flat], np.cumsum(sizes) - sizes) / sizes[:, None].astype(np.float32), flat, sizes


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class BlockLabeller:
    """Scores every block of a page between 0 and 1 (article)."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        size = PATH_SIZE + WORD_SIZE + FIGURES
        shapes = {
            "path": (PATHS, PATH_SIZE),
            "word": (WORDS, WORD_SIZE),
            "input": (2, size, 4 * CELLS),
            "memory": (2, CELLS, 4 * CELLS),
            "bias": (2, 1, 4 * CELLS),
            "direct": (size, 1),
            "output": (2, CELLS, 1),
        }
        self.weights = {k: rng.normal(0, 0.2, v).astype(np.float32) for k, v in shapes.items()}
        self.weights["word"] *= 0.1  # words that training did not meet say little

    def _forward(self, pages: Sequence[Sequence[Block]]) -> dict:
        """Scores of the pages' blocks, filled up to the longest page, and all that training needs."""
        w, blocks = self.weights, [b for page in pages for b in page]
        paths = _means(w["path"], [_path_buckets(b.path) for b in blocks])
        words = _means(w["word"], [b.text.lower().split() for b in blocks], _buckets.__getitem__)
        if len(_buckets) > MOST_WORDS:
            _buckets.clear()
        figures = np.array([_figures(b) for b in blocks], np.float32)
        lengths = np.fromiter(map(len, pages), np.int64, len(pages))
        steps, here = int(lengths.max()), np.arange(int(lengths.max()))
        there = here < lengths[:, None]
        x = np.zeros((len(pages), steps, len(w["direct"])), np.float32)
        x[there] = np.concatenate([paths[0], words[0], figures], 1)
        turned = np.where(there, lengths[:, None] - 1 - here, here)[..., None]  # the second direction starts at a page's end
        both = np.stack([x, np.take_along_axis(x, turned, 1)])
        given = (both.reshape(2, -1, x.shape[2]) @ w["input"] + w["bias"]).reshape(2, len(pages), steps, -1)
        gates, cells, states = np.empty_like(given), *(np.zeros((steps + 1, 2, len(pages), CELLS), np.float32) for _ in "cs")
        for t in range(steps):
            z = given[:, :, t] + states[t] @ w["memory"]
            z[..., :-CELLS] = _sigmoid(z[..., :-CELLS])
            z[..., -CELLS:] = np.tanh(z[..., -CELLS:])
            keep, new, show, value = np.split(z, 4, -1)
            cells[t + 1] = keep * cells[t] + new * value
            states[t + 1] = show * np.tanh(cells[t + 1])
            gates[:, :, t] = z
        out = (states[1:].transpose(1, 2, 0, 3).reshape(2, -1, CELLS) @ w["output"]).reshape(2, len(pages), steps)
        logits = (x @ w["direct"])[..., 0] + out[0] + np.take_along_axis(out[1], turned[..., 0], 1)
        return locals()

    def _gradients(self, f: dict, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean log loss for each table of weights."""
        w, there, x, turned, gates, cells, states = (f[k] for k in ("w", "there", "x", "turned", "gates", "cells", "states"))
        error = np.zeros(there.shape, np.float32)
        error[there] = (_sigmoid(f["logits"][there]) - labels) / len(labels)
        each = np.stack([error, np.take_along_axis(error, turned[..., 0], 1)])[..., None]
        g = {"output": np.einsum("tdpc,dpto->dco", states[1:], each), "direct": np.einsum("pts,pt->s", x, error)[:, None]}
        d_given, d_state, d_cell, g["memory"] = np.empty_like(gates), 0.0, 0.0, np.zeros_like(w["memory"])
        for t in reversed(range(f["steps"])):
            keep, new, show, value = np.split(gates[:, :, t], 4, -1)
            shown = np.tanh(cells[t + 1])
            d_state = d_state + each[:, :, t] * w["output"].transpose(0, 2, 1)
            d_cell = d_cell + d_state * show * (1 - shown**2)
            parts = d_cell * cells[t] * keep * (1 - keep), d_cell * value * new * (1 - new), d_state * shown * show * (1 - show), d_cell * new * (1 - value**2)
            d_given[:, :, t] = d = np.concatenate(parts, -1)
            g["memory"] += states[t].transpose(0, 2, 1) @ d
            d_state, d_cell = d @ w["memory"].transpose(0, 2, 1), d_cell * keep
        flat, both = d_given.reshape(2, -1, 4 * CELLS), f["both"].reshape(2, -1, x.shape[2])
        g["input"], g["bias"] = both.transpose(0, 2, 1) @ flat, flat.sum(1, keepdims=True)
        d_both = (flat @ w["input"].transpose(0, 2, 1)).reshape(f["both"].shape)
        d_x = (d_both[0] + np.take_along_axis(d_both[1], turned, 1) + error[..., None] * w["direct"][:, 0])[there]
        for name, part, own in (("path", f["paths"], d_x[:, :PATH_SIZE]), ("word", f["words"], d_x[:, PATH_SIZE : PATH_SIZE + WORD_SIZE])):
            g[name] = np.zeros_like(w[name])
            np.add.at(g[name], part[1], np.repeat(own / part[2][:, None].astype(np.float32), part[2], 0))
        return g

    def fit(self, pages: Sequence[Sequence[Block]], labels: Sequence[Sequence[bool]], seed: int = 0) -> BlockLabeller:
        """Train on labelled pages by Adam; the order of steps depends on ``seed`` alone."""
        rng, moments, step = np.random.default_rng(seed), {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in self.weights.items()}, 0
        by_length = sorted(range(len(pages)), key=lambda i: len(pages[i]))
        batches = [by_length[i : i + STEP_PAGES] for i in range(0, len(by_length), STEP_PAGES)]
        for epoch in range(EPOCHS):
            for at in rng.permutation(len(batches)):
                step += 1
                gradients = self._gradients(self._forward([pages[i] for i in batches[at]]), np.concatenate([labels[i] for i in batches[at]]).astype(np.float32))
                size = STEP_SIZE * (1 - epoch / EPOCHS)
                for name, g in gradients.items():
                    mean, spread = moments[name]
                    mean += 0.1 * (g - mean)
                    spread += 0.01 * (g**2 - spread)
                    self.weights[name] -= size * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-6)
        return self

    def label(self, pages: Sequence[Sequence[Block]]) -> list[np.ndarray]:
        """For each page, which of its blocks belong to the article."""
        out = [np.zeros(0, bool)] * len(pages)
        order = sorted((i for i in range(len(pages)) if pages[i]), key=lambda i: len(pages[i]))
        start = 0
        for end in range(1, len(order) + 1):
            if end == len(order) or (end - start + 1) * len(pages[order[end]]) > MOST_CELLS:
                f = self._forward([pages[i] for i in order[start:end]])
                for i, scores in zip(order[start:end], f["logits"]):
                    out[i] = scores[: len(pages[i])] > 0
                start = end
        return out


def labelled_pages(count: int = PAGES, seed: int = 1) -> tuple[list[list[Block]], list[list[bool]]]:
    """Made-up pages as blocks, and which blocks are the article's."""
    maker = PageMaker(seed)
    marked = [split_blocks(maker.page()) for _ in range(count)]
    labels = [[MARK in b.text for b in page] for page in marked]
    return [[b._replace(text=b.text.replace(MARK, "")) for b in page] for page in marked], labels


def main_text(pages: DataFrame, labeller: BlockLabeller | None = None) -> DataFrame:
    """``page_id``, ``url``, main ``text`` and its ``n_chars`` for every row of ``pages`` (with ``html``).

    Blocks are joined by line breaks.  Pages without an article, NULL and empty ones have an empty text;
    repeated rows and NULL ids stay as they are; pages of any length are read to their end; an empty table
    gives an empty result.
    """
    import pyarrow as pa

    weights = (labeller or BlockLabeller().fit(*labelled_pages())).weights

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = BlockLabeller()
        reader.weights = weights
        for batch in batches:
            blocks = [split_blocks(html or "") for html in batch.column("html").to_pylist()]
            texts = ["\n".join(b.text for b, kept in zip(page, own) if kept) for page, own in zip(blocks, reader.label(blocks))]
            columns = [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", F.col("url").cast("string"), "html").mapInArrow(extract, f"page_id {kind}, url string, text string, n_chars long")


def page_text_report(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page."""
    return main_text(read_table(spark, root, "pages"))

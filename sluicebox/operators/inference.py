"""Model inference on a text column, with errors captured per row so that one failure does not fail the job.

A model is any picklable callable. The result is a struct of ``output``, ``error`` and ``elapsed_s``,
all null for a null input. Calls are slow and may be billed, so write the result to a table
before reading it more than once.
"""

import time
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from sluicebox.operators.slicing import slice_batches

EmbeddingModel = Callable[[str], Sequence[float]]
LanguageModel = Callable[..., str]

_EMBEDDING_CACHE_SIZE = 4096
# Prompts and responses are long, so limit how many a task holds in memory as Python objects.
_PROMPT_BATCH_SIZE = 512


class _CallResult(NamedTuple):
    output: object = None
    error: str | None = None
    elapsed_s: float | None = None


def embed(text: Column | str, model: EmbeddingModel) -> Column:
    """Compute an embedding for each text. Successful results are cached for duplicate texts; failures are not.

    A model with an ``embed_many`` method is called in batches of ``texts_per_call``, falling back to single calls.
    """
    return _make_model_udf(model, pa.list_(pa.float64()), partial(_Embedder, model))(
        text
    )


def complete(
    prompt: Column | str, model: LanguageModel, parameters: Mapping[str, object]
) -> Column:
    """Generate a completion with ``model(prompt, **parameters)``. Duplicate prompts are sampled independently."""

    def generate(prompt_text: str) -> str:
        response = model(prompt_text, **parameters)
        if not isinstance(response, str):
            raise TypeError(f"The model gave {type(response).__name__} instead of text")
        # Replace lone surrogates: JSON allows them, but they would fail serialization of the whole batch.
        return response.encode(errors="replace").decode()

    try_generate = partial(_try_call, generate)
    return _make_model_udf(
        model,
        pa.string(),
        lambda map_fn: partial(map_fn, try_generate),
        _PROMPT_BATCH_SIZE,
    )(prompt)


class _Embedder:
    """Batches and caches embedding calls within a task. ``map_fn`` is the built-in ``map`` or a thread pool's."""

    def __init__(self, model: EmbeddingModel, map_fn: Callable):
        self.model = model
        self.each = map_fn
        self.known: dict[str, _CallResult] = {}

    def __call__(self, texts: Sequence[str | None]) -> list[_CallResult]:
        counts = Counter(texts)
        if hasattr(self.model, "embed_many"):
            uncached = [
                text for text in counts if text is not None and text not in self.known
            ]
            batch_size = self.model.texts_per_call
            list(
                self.each(
                    self._ask_many,
                    (
                        uncached[i : i + batch_size]
                        for i in range(0, len(uncached), batch_size)
                    ),
                )
            )
        results = list(self.each(self._ask, texts))
        self.known = {
            text: self.known[text]
            for text, _ in counts.most_common(_EMBEDDING_CACHE_SIZE)
            if text in self.known
        }
        return results

    def _ask_many(self, texts: list[str]) -> None:
        def embed_batch(asked: list[str]) -> dict[str, list[float]]:
            return dict(
                zip(asked, map(_as_vector, self.model.embed_many(asked)), strict=True)
            )

        result = _try_call(embed_batch, texts)
        self.known.update(
            {
                text: result._replace(output=vector)
                for text, vector in (result.output or {}).items()
            }
        )

    def _ask(self, text: str | None) -> _CallResult:
        result = self.known.get(text) or _try_call(
            lambda asked: _as_vector(self.model(asked)), text
        )
        if result.error is None:
            self.known[text] = result
        return result


def _as_vector(numbers: Iterable[float]) -> list[float]:
    return list(map(float, numbers))


def _try_call(call: Callable, asked) -> _CallResult:
    if asked is None:
        return _CallResult()
    start_time = time.perf_counter()
    try:
        return _CallResult(call(asked), None, time.perf_counter() - start_time)
    except Exception as error:
        return _CallResult(
            None, f"{type(error).__name__}: {error}", time.perf_counter() - start_time
        )


def _make_model_udf(
    model: Callable,
    output: pa.DataType,
    make_batch_fn: Callable,
    batch_size: int | None = None,
) -> Callable:
    """Build the inference UDF. A network-bound model sets ``concurrent_calls`` to its per-task concurrency limit."""
    num_threads = getattr(model, "concurrent_calls", 1)
    result_type = pa.struct(
        {"output": output, "error": pa.string(), "elapsed_s": pa.float64()}
    )

    @arrow_udf(from_arrow_type(result_type))
    def model_call(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with ThreadPoolExecutor(num_threads) as pool:
            batch_fn = make_batch_fn(pool.map if num_threads > 1 else map)
            for texts in slice_batches(batches, batch_size):
                yield pa.array(
                    list(batch_fn(texts.to_pylist())), result_type, from_pandas=True
                )

    # Mark as nondeterministic, since Spark may re-evaluate a deterministic expression for each reference.
    return model_call.asNondeterministic()

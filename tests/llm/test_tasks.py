"""Tests for Python worker memory limits and model caching across tasks."""

import weakref

from backsight.llm.tasks import (
    lengths_to_offsets,
    held_while_used,
    release_memory,
    chunk_ranges,
)


class SelfReferencingModel:
    """Stub model with a reference cycle, like the one between an encoder and its word cache."""

    def __init__(self, name):
        self.name, self.itself = name, self


def test_model_is_cached_across_tasks_and_evicted_when_unused():
    get_model = held_while_used(lambda name: SelfReferencingModel(name))
    model_ref = weakref.ref(get_model("a"))
    for _ in range(3):
        release_memory()
        assert get_model("a") is model_ref()
    release_memory()
    assert model_ref() is not None
    release_memory()
    assert model_ref() is None


def test_worker_caches_one_model_at_a_time():
    get_model = held_while_used(lambda name: SelfReferencingModel(name))
    get_other_model = held_while_used(lambda name: SelfReferencingModel(name * 2))
    first_model = get_model("a")
    assert (get_model("b").name, get_other_model("a").name) == ("b", "aa")
    assert get_model("a") is not first_model


def test_chunks_cover_all_items_and_only_single_item_chunks_exceed_limit():
    assert list(chunk_ranges(lengths_to_offsets([2, 3, 1, 9, 0, 5]), 5)) == [
        (0, 2),
        (2, 3),
        (3, 4),
        (4, 6),
    ]
    assert list(chunk_ranges(lengths_to_offsets([]), 5)) == []

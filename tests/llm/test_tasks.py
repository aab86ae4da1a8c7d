"""Tests for worker-side caching across tasks."""

from tomekin.llm import tasks


def test_cached_result_is_evicted_after_a_task_that_does_not_use_it():
    cache_misses = []
    get_cached = tasks.kept_while_used(cache_misses.append)
    for task_keys in ("aab", "a", "ab", "", "a"):
        for key in task_keys:
            get_cached(key)
        tasks._release_memory()
    assert cache_misses == ["a", "b", "b", "a"]

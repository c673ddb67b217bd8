"""Front-coded runs and their merge against plain sorting."""
import os

from hypothesis import given
from hypothesis import strategies as st

from strata.llm import string_merge

STRINGS = st.lists(st.text("ab\0", max_size=12).map(str.encode))


@given(st.lists(STRINGS, min_size=1, max_size=9))
def test_merge_equals_sorting(parts):
    runs = [string_merge.Run.of(sorted(p)) for p in parts]
    order, shared = string_merge.merge(runs)
    strings = [s for r in runs for s in r.strings]
    merged = [strings[i] for i in order]
    assert sorted(order) == list(range(len(strings))) and merged == sorted(strings)
    assert shared.tolist()[1:] == [len(os.path.commonprefix(p)) for p in zip(merged, merged[1:])]


@given(STRINGS)
def test_front_coding_round_trip(strings):
    run = string_merge.Run.of(sorted(strings))
    assert string_merge.front_decode(*string_merge.front_code(run)) == run

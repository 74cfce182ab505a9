"""The shared work folder comes from the session's checkpoint setting."""

from connlens.functions.time import day_start_of_label, grain_seconds, label_grain
from connlens.session import checkpoint_root, fresh_work_dir


def test_work_dirs_live_under_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    a, b = fresh_work_dir(spark, "x"), fresh_work_dir(spark, "x")
    assert a.startswith(root) and b.startswith(root) and a != b


def test_grains_and_day_starts():
    assert [grain_seconds(g) for g in ("hour", "minute", "min", "second", "sec")] == [3600, 60, 60, 1, 1]
    assert label_grain("minute") == "min"
    try:
        grain_seconds("week")
    except ValueError:
        pass
    else:
        raise AssertionError("unknown grains must be rejected")
    assert day_start_of_label("03.03.24") == 1709424000
    assert day_start_of_label("3.3.24") is None and day_start_of_label("bad") is None

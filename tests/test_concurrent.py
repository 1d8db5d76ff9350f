from meterlake.plans.concurrent import raise_first, run_all


def test_results_and_failures_are_kept_per_action():
    def boom():
        raise ValueError("no")

    out = run_all({"a": lambda: 1, "b": boom, "c": lambda: 3})
    assert out["a"] == 1 and out["c"] == 3 and isinstance(out["b"], ValueError)
    try:
        raise_first(out)
    except ValueError as err:
        assert str(err) == "no"
    else:
        raise AssertionError("expected the failure to be raised")
    assert run_all({}) == {}

"""Role profiles: every posting is in the nearest profile, and profiles tell postings apart."""

from jobtide.plans import profiles, queries


def _distance(row, share):
    return sum(((t in row) - s) ** 2 for t, s in share.items())


def test_postings_are_in_their_nearest_profile(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    lists = {r.master_seq: set(r.technologies) for r in queries.tagged_master(spark, base).where("technologies IS NOT NULL").collect()}
    out = {r.master_seq: r for r in queries.role_profiles(spark, base).collect()}
    assert out.keys() == lists.keys() and {r.profile for r in out.values()} == set(range(1, 7))
    terms = sorted(set().union(*lists.values()))

    def shares(members):
        return {t: sum(t in m for m in members) / len(members) for t in terms}

    of = {p: shares([lists[k] for k, r in out.items() if r.profile == p]) for p in range(1, 7)}
    whole = shares(list(lists.values()))
    assert all(r.typical == [t for t in terms if of[r.profile][t] >= 0.5] for r in out.values())
    own = {k: _distance(lists[k], of[r.profile]) for k, r in out.items()}
    nearest = sum(own[k] <= min(_distance(lists[k], s) for s in of.values()) + 1e-9 for k in out)
    assert nearest >= 0.99 * len(out)
    assert sum(own.values()) <= 0.9 * sum(_distance(x, whole) for x in lists.values())


def test_few_different_lists_get_a_profile_each(spark, tmp_dir):
    for n, lists in enumerate(([], [["a"], ["a"]], [["a"], ["b", "c"], ["c", "b"], ["d"]])):
        df = spark.createDataFrame([*enumerate(lists), (99, None)], "master_seq long, technologies array<string>")
        out = {r.master_seq: (r.profile, r.typical) for r in profiles.role_profiles(df, f"{tmp_dir}/{n}").collect()}
        assert {k: v[1] for k, v in out.items()} == {i: sorted(x) for i, x in enumerate(lists)}
        assert len({v[0] for v in out.values()}) == len({tuple(sorted(x)) for x in lists})

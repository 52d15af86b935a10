"""The masked copy joins like the original and holds none of the values it replaces."""

from flatreg import specs
from flatreg.plans import masking

TABLES = ((specs.RESIDENTS, "user_national_id"), (specs.DWELLINGS, "owner_national_id"), (specs.VEHICLES, "owner_national_id"))


def values(df, column):
    return {r[0] for r in df.select(column).dropna().distinct().collect()}


def test_the_secret_decides(spark, small_dir):
    rows = lambda secret: sorted(map(tuple, masking.masked_registry_copy(spark, small_dir, secret).where("source = 'vehicles'").select("national_id", "licence_plate").collect()))
    assert rows("one") == rows("one")
    assert not set(rows("one")) & set(rows("two"))


def test_ids_stay_apart(spark):
    """Neighbouring ids, negative ones and those at the top of the range."""
    for low in (-5, 0, (1 << 63) - 2001):
        ids = spark.range(low, low + 2000)
        got = values(ids.select(masking.masked_id("id", "s", low, low + 1999).alias("id")), "id")
        assert len(got) == 2000 and not got & set(range(low, low + 2000))

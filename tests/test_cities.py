"""Spellings of one city come together under the most played one. Places are made up for the test."""

from eventmart.operators import dimensions
from tests.helpers import rows_of


def test_variants_of_a_city(spark):
    plays = [("Gießen ", "he", "1", 1.0, 2.0)] * 3 + [("GIESSEN", "HE", "1", 5.0, 5.0)] * 2 + [("giessen", " HE", None, 5.0, 5.0)] * 2 + [("Ulm", "BW", "2", None, 3.0), ("ULM", "BW", "2", 4.0, None), (None, "BW", "2", 1.0, 1.0)]
    listens = spark.createDataFrame(plays, "city string, state string, zip string, latitude double, longitude double")
    places = dimensions.dim_location(dimensions.location_candidates(listens), spark.createDataFrame([("HE", "Hesse")], "stateCode string, stateName string"))
    clean = dimensions.cities(listens, places)
    assert rows_of(clean) == {("HE", "Gießen", 5, 5, 3, 7): 1, ("BW", "ULM", None, None, 2, 2): 1}
    owners = dimensions.city_of_places(places, clean)
    assert owners.count() == places.count() == 5 and owners.where("cleanCity is null").count() == 0

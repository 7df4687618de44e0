"""Anomaly flags of readings whose places are spelled in several ways."""

from pyspark.sql import functions as F

from riskloom.functions.text import normalize_key
from riskloom.operators.anomalies import flag_anomalies, flag_spelled_anomalies


def test_spellings_of_a_place_share_their_moments(spark):
    calm = [("temp", name, 20.0 + i % 3) for i in range(30) for name in ("Chocó", " CHOCO")]
    rows = calm + [("temp", "choco\t", 90.0), ("temp", None, 5.0), ("prec", "Chocó", 1.0)]
    rows += [("hum", name, 0.5) for name in ("Nuquí", "NUQUI", "nuqui") for _ in range(7)]
    spelled = spark.createDataFrame(rows, "variable string, entity string, value double")
    found = flag_spelled_anomalies(spelled)
    assert found.columns == ["variable", "entity", "value", "entity_mean", "entity_std", "z", "is_anomaly"]
    assert [(r.entity, r.value) for r in found.filter("is_anomaly").collect()] == [("CHOCO", 90.0)]
    same = {(r.entity_mean, r.entity_std, r.z) for r in found.filter("variable = 'hum'").collect()}
    assert same == {(0.5, 0.0, 0.0)}

    def rounded(flagged):
        figures = [F.round(c, 9).alias(c) for c in ("entity_mean", "entity_std", "z")]
        return sorted(map(str, flagged.select("variable", "entity", "value", *figures, "is_anomaly").collect()))

    plain = flag_anomalies(spelled.withColumn("entity", normalize_key("entity")))
    plain = plain.filter("variable != 'hum'")
    assert rounded(found.filter("variable != 'hum'")) == rounded(plain)

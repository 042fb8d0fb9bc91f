"""Minority oversampling as a pipeline stage that can be saved and loaded."""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

from delaykit.operators.neighbors import smote


class SmoteOversampler(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Adds synthetic minority rows; the parameters are those of :func:`~delaykit.operators.neighbors.smote`.

    Use it on rows to fit with. In a fitted pipeline it would also oversample the rows to score.
    """

    featuresCol = Param(Params._dummy(), "featuresCol", "column with the feature array", TypeConverters.toString)
    labelCol = Param(Params._dummy(), "labelCol", "column with the label", TypeConverters.toString)
    percentOver = Param(Params._dummy(), "percentOver", "synthetic rows per 100 minority rows", TypeConverters.toInt)
    gap = Param(Params._dummy(), "gap", "share of the way to the neighbour; None draws it for each pair")
    seed = Param(Params._dummy(), "seed", "seed of drawn gaps", TypeConverters.toInt)
    method = Param(Params._dummy(), "method", "neighbour search: exact or lsh", TypeConverters.toString)
    distinctOriginals = Param(Params._dummy(), "distinctOriginals", "keep one of equal original rows",
                              TypeConverters.toBoolean)

    @keyword_only
    def __init__(self, *, featuresCol: str = "features", labelCol: str = "label", percentOver: int = 200, gap: float | None = 0.2, seed: int = 42, method: str = "exact",
                 distinctOriginals: bool = False):
        super().__init__()
        for name, value in {"featuresCol": "features", "labelCol": "label", "percentOver": 200, "gap": 0.2, "seed": 42, "method": "exact",
                            "distinctOriginals": False, **self._input_kwargs}.items():
            self.set(self.getParam(name), value)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        def value(name: str):
            return self.getOrDefault(name)
        # Names change places, so that another column may be called features or label.
        names = {value("featuresCol"): "features", value("labelCol"): "label"}
        back = {new: old for old, new in names.items()}
        renamed = dataset.toDF(*(names.get(c, back.get(c, c)) for c in dataset.columns))
        found = smote(dataset.sparkSession, renamed, value("percentOver"), value("gap"), value("seed"),
                      value("method"), value("distinctOriginals"))
        return found.toDF(*(back.get(c, names.get(c, c)) for c in found.columns))

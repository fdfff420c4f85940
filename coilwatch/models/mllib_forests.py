"""MLlib random forest subclasses that avoid slow model initialization.

PySpark discovers a model's params by evaluating every attribute that is not a plain property. On each fit, this wraps
every tree in the forest, at about 90 JVM calls per tree. Redefining `trees` as a plain property avoids that overhead.
"""

from pyspark.ml import classification, regression


class RandomForestClassificationModel(classification.RandomForestClassificationModel):
    trees = property(lambda self: super().trees)


class RandomForestRegressionModel(regression.RandomForestRegressionModel):
    trees = property(lambda self: super().trees)


class RandomForestClassifier(classification.RandomForestClassifier):
    def _create_model(self, java_model) -> RandomForestClassificationModel:
        return RandomForestClassificationModel(java_model)


class RandomForestRegressor(regression.RandomForestRegressor):
    def _create_model(self, java_model) -> RandomForestRegressionModel:
        return RandomForestRegressionModel(java_model)

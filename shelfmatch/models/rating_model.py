"""End-to-end model that predicts a rating and its probabilities from a cleaned query and title."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shelfmatch.functions.ratings import LABEL, SOURCES, sources_column
from shelfmatch.models import svm
from shelfmatch.models.calibration import FOLDS, train_calibrated
from shelfmatch.models.features import FeatureSettings, FeatureSpace
from shelfmatch.models.kernel import KernelClassifier, KernelMap
from shelfmatch.operators.concurrency import run_concurrently
from shelfmatch.operators.oversampling import Oversampler, build_borderline_graph
from shelfmatch.sources.settings import read_settings, write_settings
from shelfmatch.sources.stop_words import StopWords
from shelfmatch.sources.workspace import RollingCheckpoint, materialize, working_tables

# The classifier whose support vectors seed the oversampling.
BORDERLINE_TASK = svm.SvmTask(c=10.0, hinge=True)


def fit_borderline_sampler(
    points: DataFrame,
    kernel: KernelMap,
    num_neighbours: int = 4,
    task: svm.SvmTask = BORDERLINE_TASK,
) -> tuple[Oversampler, KernelClassifier]:
    """Return a borderline oversampler and the SVM whose support vectors seed it.

    The neighbour graph is built concurrently with SVM training.
    """
    steps = [
        lambda: svm.train(points, kernel, [task]),
        lambda: build_borderline_graph(points, kernel.width, num_neighbours),
    ]
    [classifier], graph = run_concurrently(
        points.sparkSession, lambda step: step(), steps
    )
    return (
        Oversampler.at_borders(points, graph, classifier.is_support(LABEL)),
        classifier,
    )


@dataclass(frozen=True)
class TrainingSettings:
    """Classifier hyperparameters; see ``svm`` for details.

    Disabling ``calibration_folds`` makes training cheaper, but the probabilities overconfident.
    """

    c: float = 10.0
    gamma: float | str = "auto"
    class_weight: str | None = None
    kernel: str = "rbf"
    landmarks: int = svm.LANDMARKS
    calibration_folds: int = FOLDS


@dataclass(frozen=True)
class RatingModel:
    """A feature space and the classifier trained in it."""

    space: FeatureSpace
    classifier: KernelClassifier

    @classmethod
    def fit(
        cls,
        pairs: DataFrame,
        stop_words: StopWords,
        settings: FeatureSettings = FeatureSettings(),
        training: TrainingSettings = TrainingSettings(),
        oversample: bool = False,
    ) -> "RatingModel":
        """Fit on rows with a unique ``id``, ``query``, ``product_title`` and a rating.

        Synthetic rows list the pairs they were derived from in a ``sources`` column.
        """
        return cls.fit_variants(pairs, stop_words, settings, training, [oversample])[0]

    @classmethod
    def fit_variants(
        cls,
        pairs: DataFrame,
        stop_words: StopWords,
        settings: FeatureSettings,
        training: TrainingSettings,
        oversample_flags: Sequence[bool],
    ) -> list["RatingModel"]:
        """Fit one model per oversampling flag, computing the features only once."""
        key = ["id", LABEL]
        task = svm.SvmTask(training.c, class_weight=training.class_weight)
        key += [SOURCES] if SOURCES in pairs.columns else []
        checkpoint = RollingCheckpoint(materialize)
        space, vectors = FeatureSpace.fit(pairs, key, stop_words, settings, checkpoint)
        kernel_params = (training.kernel, training.gamma, training.landmarks)
        configs = [(oversample, task) for oversample in oversample_flags]
        with working_tables(pairs.sparkSession):
            points = space.training_points(vectors, key)
            checkpoint.release(pairs.sparkSession)
            kernel = svm.fit_kernel(points, space.width, *kernel_params)
            classifiers = train_classifiers(
                points, kernel, configs, training.calibration_folds
            )
        return [cls(space, classifier) for classifier in classifiers]

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RatingModel":
        """Read a model written by :meth:`save`."""
        classifier = KernelClassifier.from_settings(
            read_settings(spark, f"{path}/classifier")
        )
        return cls(FeatureSpace.load(spark, f"{path}/features"), classifier)

    def save(self, path: str) -> None:
        """Write everything that :meth:`predict` needs to a new directory."""
        self.space.save(f"{path}/features")
        spark = self.space.vocabulary.terms.sparkSession
        write_settings(spark, f"{path}/classifier", self.classifier.to_settings())

    def predict(self, pairs: DataFrame, key: Sequence[str] = ("id",)) -> DataFrame:
        """Return ``key``, ``prediction``, probabilities ``p1``-``p4`` and scores ``d1``-``d4``."""
        scored = self.space.transform(pairs, key).withColumn(
            "verdict", self.classifier.verdict()
        )
        return scored.select(*key, "verdict.*")


def train_classifiers(
    points: DataFrame,
    kernel: KernelMap,
    configs: Sequence[tuple[bool, svm.SvmTask]],
    calibration_folds: int = 0,
) -> list[KernelClassifier]:
    """Train one classifier per ``(oversample, task)`` config, oversampling at most once."""

    def train(oversample: bool) -> dict[svm.SvmTask, KernelClassifier]:
        tasks = list(
            dict.fromkeys(task for flag, task in configs if flag == oversample)
        )
        df = points.withColumn(SOURCES, sources_column(points))
        warm_start = None
        if oversample:
            sampler, warm_start = fit_borderline_sampler(points, kernel)
            df = sampler.balanced()
        return dict(
            zip(
                tasks,
                train_calibrated(df, kernel, tasks, calibration_folds, warm_start),
            )
        )

    flags = sorted({oversample for oversample, _ in configs})
    classifiers = dict(zip(flags, run_concurrently(points.sparkSession, train, flags)))
    return [classifiers[oversample][task] for oversample, task in configs]

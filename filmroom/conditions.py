"""Conditions used as image labels, and the training targets built from them."""

from dataclasses import dataclass

# Label columns, in the output order of a nine-output model.
CONDITIONS = (
    "no_finding",
    "enlarged_cardiomediastinum",
    "cardiomegaly",
    "lung_opacity",
    "pneumonia",
    "pleural_effusion",
    "pleural_other",
    "fracture",
    "support_devices",
)

# Name of the target, model or score set that covers all conditions.
ALL = "all"


def title(condition: str) -> str:
    """Return the condition's CSV column header, such as ``Pleural Effusion``."""
    return condition.replace("_", " ").title()


@dataclass(frozen=True)
class Target:
    """A model's training target.

    A single-condition target trains on the rows labelled for that condition. ``all`` trains on every row,
    with missing labels imputed as 0, so the two produce different models by design.
    """

    name: str

    def __post_init__(self) -> None:
        if self.name != ALL and self.name not in CONDITIONS:
            raise ValueError(
                f"unknown target {self.name!r}; expected {ALL!r} or one of {CONDITIONS}"
            )

    @property
    def conditions(self) -> tuple[str, ...]:
        """The conditions the model predicts, in output order."""
        return CONDITIONS if self.name == ALL else (self.name,)

    @property
    def positions(self) -> list[int]:
        """Indices of :attr:`conditions` in ``CONDITIONS``."""
        return [CONDITIONS.index(condition) for condition in self.conditions]

    @property
    def is_sample(self) -> str:
        """SQL predicate selecting the manifest rows used to train this target."""
        return (
            "true"
            if self.name == ALL
            else f"({self.name} IS NOT NULL AND NOT isnan({self.name}))"
        )


SINGLE_CONDITION_TARGETS = tuple(Target(condition) for condition in CONDITIONS)

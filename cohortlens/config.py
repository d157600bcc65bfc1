"""Event vocabulary and funnel definition.

Every operator that interprets ``event_type`` reads it from a
:class:`Vocabulary`, so a product with other event names can reuse the same
operators by passing its own instance. Event types are compared exactly:
case, spaces and punctuation count, so ``"Session_Start"`` is not engagement.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class FunnelStage:
    """One stage of the activation funnel: its order, label and the flag it sums."""

    order: int
    label: str
    flag: str


@dataclass(frozen=True)
class Vocabulary:
    """Event types that drive the metrics.

    ``engagement`` are the types that count as activity (DAU, MAU, retention).
    ``signup``, ``onboarding`` and ``key_action`` are lifecycle types used by the
    funnel, ``churn`` marks an explicit churn. ``stages`` are the funnel stages in
    order; the last one, ``became_active``, is derived from engagement and has no
    event type of its own.
    """

    # The four event types that count as product activity.
    engagement: tuple[str, ...] = ("session_start", "feature_used", "report_viewed", "project_updated")
    signup: str = "signup"
    onboarding: str = "onboarding_completed"
    key_action: str = "first_key_action"
    churn: str = "churned"
    # Funnel stages in order: label shown on the dashboard, flag column summed.
    stages: tuple[FunnelStage, ...] = field(
        default_factory=lambda: (
            FunnelStage(1, "Signed up", "signup"),
            FunnelStage(2, "Completed onboarding", "onboarding_completed"),
            FunnelStage(3, "First key action", "first_key_action"),
            FunnelStage(4, "Became active", "became_active"),
        )
    )
    # Label of the funnel segment that holds every user.
    all_users_label: str = "All Users"

    @property
    def lifecycle(self) -> tuple[str, ...]:
        """Lifecycle types in the order the per-user flag tables list them."""
        return (self.signup, self.onboarding, self.key_action, self.churn)

    @property
    def known_types(self) -> tuple[str, ...]:
        """Every type the metrics understand: lifecycle first, then engagement."""
        return self.lifecycle + self.engagement

    def stage(self, label: str) -> FunnelStage:
        for s in self.stages:
            if s.label == label:
                return s
        raise ValueError(f"unknown funnel stage {label!r}")


DEFAULT_VOCABULARY = Vocabulary()

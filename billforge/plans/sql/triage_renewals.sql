-- Due subscriptions split into scheduled cancellations and renewals.
SELECT id,
       CASE WHEN cancel_at IS NOT NULL AND cancel_at <= TIMESTAMPTZ '2026-07-01 00:00:00+00' THEN 'cancel' ELSE 'renew' END AS action,
       CASE WHEN cancel_at IS NOT NULL AND cancel_at <= TIMESTAMPTZ '2026-07-01 00:00:00+00' THEN 'cancelled' ELSE status END AS new_status,
       CASE WHEN cancel_at IS NOT NULL AND cancel_at <= TIMESTAMPTZ '2026-07-01 00:00:00+00'
            THEN coalesce(cancelled_at, TIMESTAMPTZ '2026-07-01 00:00:00+00') ELSE cancelled_at END AS cancelled_at
FROM subscriptions
WHERE status IN ('trialing', 'active', 'past_due') AND current_period_end <= TIMESTAMPTZ '2026-07-01 00:00:00+00'

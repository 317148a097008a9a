SELECT DISTINCT ON (subscription_period_id)
    subscription_period_id,
    billing_episode_number,
    episode_started_at,
    failed_attempt_count,
    first_failed_at,
    recovered_at,
    if(first_failed_at IS NULL, if(successes > 0, 'paid', 'unknown'), if(recovered_at IS NULL, 'failing', 'recovered'))
        AS billing_status
FROM billing_episodes
ORDER BY billing_episode_number DESC

SELECT ecosystem, unnest(['time', 'updates']) AS measure,
       unnest([epoch_us(first_post_at) - epoch_us(first_pre_at), first_post_rank - first_pre_rank]) AS amount,
       amount / if(measure = 'time', 2592e9, 1) AS value
FROM package_summary
WHERE pre_releases > 0 AND post_releases > 0

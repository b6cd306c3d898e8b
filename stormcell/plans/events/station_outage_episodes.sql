WITH {{episodes}}
SELECT *, (epoch_us(episode_end) - epoch_us(episode_start)) / 6e7 AS down_minutes FROM episodes

SELECT project_id, account, asset, sum(if(direction = 'in', amount, -amount)) AS stake_amount
FROM treasury WHERE stake_related GROUP BY ALL

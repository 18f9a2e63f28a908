SELECT log_id, event_table[6:] AS event_type, i['game_id'] AS game_id, s['actor'] AS actor,
       s['fmp'] AS fmp, i['cell'] AS cell, s['winner'] AS winner, s['resigner'] AS resigner,
       s['timedout'] AS timedout, s['operation'] AS operation, s['choice'] AS choice, i['color'] AS color,
       n['betamount'] AS betamount, s['betasset'] AS betasset, i['game_type'] AS game_type,
       n['fmcosts'] AS fmcosts, s['name'] AS name, block_height, ts, tx_hash, recency
FROM typed WHERE event_table ^@ 'game_'

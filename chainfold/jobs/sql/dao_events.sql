SELECT log_id, event_table[5:] AS event_type, i['project_id'] AS project_id, i['proposal_id'] AS proposal_id,
       coalesce(s['created_by'], s['member'], s['added_by'], s['to_address'], s['voter']) AS account,
       NULL::VARCHAR AS counterparty, n['amount'] AS amount, s['asset'] AS asset,
       coalesce(b['to_stake'], b['from_stake']) AS stake_flag, s['state'] AS state,
       i['ready_at'] AS ready_at, s['result'] AS result, s['field'] AS field, s['old_value'] AS old_value,
       s['new_value'] AS new_value, s['choices'] AS choices, n['weight'] AS weight,
       project['name'] AS project_name, project['description'] AS project_description,
       project['metadata'] AS project_metadata, project['url'] AS project_url,
       project['funds_asset'] AS project_funds_asset, s['voting_system'] AS voting_system,
       n['threshold_percent'] AS threshold_percent, n['quorum_percent'] AS quorum_percent,
       n['proposal_duration_hours'] AS proposal_duration_hours,
       n['execution_delay_hours'] AS execution_delay_hours,
       n['leave_cooldown_hours'] AS leave_cooldown_hours, n['proposal_cost'] AS proposal_cost,
       n['stake_min_amount'] AS stake_min_amount, s['membership_contract'] AS membership_contract,
       s['membership_function'] AS membership_function, s['membership_nft'] AS membership_nft,
       s['membership_payload'] AS membership_payload, b['proposals_members_only'] AS proposals_members_only,
       proposal['name'] AS proposal_name, proposal['description'] AS proposal_description,
       proposal['metadata'] AS proposal_metadata, proposal['url'] AS proposal_url,
       proposal['options'] AS proposal_options, proposal['payouts'] AS proposal_payouts,
       proposal['outcome_meta'] AS proposal_outcome_meta, block_height
FROM (
    SELECT *, if(event_table = 'dao_project_created', s, NULL) AS project,
           if(event_table = 'dao_proposal_created', s, NULL) AS proposal
    FROM typed WHERE event_table ^@ 'dao_'
)

SELECT c.log_id, c.i['project_id'] AS project_id, c.s['created_by'] AS created_by,
       coalesce(p.s['name'], c.s['name']) AS name,
       coalesce(p.s['description'], c.s['description']) AS description,
       coalesce(p.s['metadata'], c.s['metadata']) AS metadata,
       coalesce(p.s['url'], c.s['url']) AS url,
       coalesce(p.s['fundsAsset'], c.s['funds_asset']) AS funds_asset,
       coalesce(p.s['votingSystem'], c.s['voting_system']) AS voting_system,
       coalesce(p.n['thresholdPercent'], c.n['threshold_percent']) AS threshold_percent,
       coalesce(p.n['quorumPercent'], c.n['quorum_percent']) AS quorum_percent,
       coalesce(p.n['proposalDurationHours'], c.n['proposal_duration_hours']) AS proposal_duration_hours,
       coalesce(p.n['executionDelayHours'], c.n['execution_delay_hours']) AS execution_delay_hours,
       coalesce(p.n['leaveCooldownHours'], c.n['leave_cooldown_hours']) AS leave_cooldown_hours,
       coalesce(p.n['proposalCost'], c.n['proposal_cost']) AS proposal_cost,
       coalesce(p.n['stakeMinAmount'], c.n['stake_min_amount']) AS stake_min_amount,
       coalesce(p.s['membershipContract'], c.s['membership_contract']) AS membership_contract,
       coalesce(p.s['membershipFunction'], c.s['membership_function']) AS membership_function,
       coalesce(p.s['membershipNFT'], c.s['membership_nft']) AS membership_nft,
       coalesce(p.s['membershipPayload'], c.s['membership_payload']) AS membership_payload,
       coalesce(p.b['proposalsMembersOnly'], c.b['proposals_members_only']) AS proposals_members_only,
       member, coalesce(active, false) AS active, last_action, last_event_block,
       coalesce(active_members, []) AS active_members, coalesce(members, []) AS members
FROM typed c
LEFT JOIN patches p ON p.target = 'project' AND p.id = c.i['project_id']
LEFT JOIN memberships m ON m.project_id = c.i['project_id']
LEFT JOIN member_lists l ON l.project_id = c.i['project_id']
WHERE c.event_table = 'dao_project_created'

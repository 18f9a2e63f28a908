FROM memberships

-- Every team code that can be understood, and the code that it stands for.
SELECT DISTINCT possession_team AS spelling, possession_team AS code FROM tracking WHERE possession_team IS NOT NULL
UNION ALL
SELECT alias_code, team_code FROM team_aliases ANTI JOIN tracking ON alias_code = possession_team

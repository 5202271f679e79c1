-- uses: dim_members_merge
SELECT * FROM dim_members_merge

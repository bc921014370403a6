-- uses: s_translated
SELECT revision_uuid, category, cpi AS sg_cpi FROM s_translated
